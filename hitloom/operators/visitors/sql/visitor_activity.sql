SELECT *,
    (website_id, event_id) IN (SELECT (website_id, event_id) FROM event_data) AS has_data,
    row_number() OVER (
        PARTITION BY website_id, session_id ORDER BY created_at DESC, event_id DESC)::INT AS rank
FROM (
    SELECT DISTINCT website_id, session_id, event_id, visit_id, created_at, event_type, event_name,
        url_path, referrer_domain
    FROM website_event
    WHERE event_type <> 5
)
QUALIFY rank <= 500
