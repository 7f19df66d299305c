SELECT * EXCLUDE (hostname), false AS inserted FROM website_session
UNION ALL BY NAME
(
    SELECT DISTINCT ON (session_id) session_id, website_id, distinct_id, browser, os, device,
        screen, language, country, region, city, created_at, true AS inserted
    FROM website_event ANTI JOIN website_session USING (session_id)
    ORDER BY created_at, event_id
)
