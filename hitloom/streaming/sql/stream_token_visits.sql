SELECT website_id, session_id, visit_hour, min(created_at) AS first_at, max(created_at) AS last_at,
    count(*) AS events
FROM {{visits_by_token}}
JOIN (SELECT DISTINCT event_id, created_at FROM website_event) USING (event_id)
GROUP BY ALL
