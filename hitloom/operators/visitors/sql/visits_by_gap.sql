WITH marked AS (
    SELECT *, coalesce(epoch_us(created_at) - lag(epoch_us(created_at)) OVER (
        PARTITION BY website_id, session_id ORDER BY created_at) > 1800000000, true) AS begins
    FROM (SELECT DISTINCT event_id, website_id, session_id, created_at FROM website_event)
)
SELECT event_id, website_id, session_id,
    count(*) FILTER (begins) OVER so_far AS visit_number,
    max(created_at) FILTER (begins) OVER so_far AS visit_start
FROM marked
WINDOW so_far AS (PARTITION BY website_id, session_id ORDER BY created_at)
