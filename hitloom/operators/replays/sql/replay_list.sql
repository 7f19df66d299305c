WITH recordings AS (
    SELECT website_id, session_id, visit_id, count(*) AS chunks, sum(event_count)::BIGINT AS events,
        min(c.started_at) AS started_at, max(c.ended_at) AS ended_at,
        max(created_at) AS last_chunk_at,
        (sum(epoch_us(c.ended_at) - epoch_us(c.started_at)) // 1000)::BIGINT AS duration_ms
    FROM (SELECT DISTINCT * FROM session_replay) c
    GROUP BY ALL
)
SELECT DISTINCT ON (website_id, session_id, visit_id) r.*, browser, os, device, country, city
FROM recordings r JOIN website_event USING (website_id, session_id, visit_id)
WHERE duration_ms >= 5000
ORDER BY created_at DESC, event_id DESC
