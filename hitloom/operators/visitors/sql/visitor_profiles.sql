WITH activity AS (
    SELECT * FROM website_event WHERE event_type <> 5
), visits AS (
    SELECT website_id, session_id, visit_id, min(created_at) AS began, max(created_at) AS ended,
        count(*) FILTER (event_type = 1) AS views, count(*) FILTER (event_type = 2) AS events
    FROM activity
    GROUP BY ALL
), latest AS (
    SELECT DISTINCT ON (website_id, session_id) website_id, session_id, distinct_id, hostname,
        browser, os, device, screen, language, country, region, city
    FROM activity
    ORDER BY created_at DESC, event_id DESC
)
SELECT latest.*, min(began) AS first_at, max(ended) AS last_at, count(*) AS visits,
    sum(views)::BIGINT AS views, sum(events)::BIGINT AS events,
    sum((epoch_us(ended) - epoch_us(began)) // 1000000)::BIGINT AS totaltime
FROM visits JOIN latest USING (website_id, session_id)
GROUP BY ALL
