WITH RECURSIVE events AS (
    SELECT DISTINCT event_id, website_id, session_id, created_at FROM website_event
), anchors AS (
    SELECT website_id, session_id, min(created_at) AS anchor_at FROM events GROUP BY ALL
    UNION ALL
    SELECT website_id, session_id, min(created_at)
    FROM anchors JOIN events USING (website_id, session_id)
    WHERE epoch_us(created_at) > epoch_us(anchor_at) + 1800000000
    GROUP BY ALL
)
SELECT event_id, e.website_id, e.session_id, anchor_at, date_trunc('hour', anchor_at) AS visit_hour
FROM events e
ASOF JOIN anchors a
    ON e.website_id = a.website_id AND e.session_id = a.session_id AND created_at >= anchor_at
