SELECT website_id, session_id, visit_start, max(created_at) AS visit_end, count(*) AS events,
    count(*) FILTER (event_type NOT IN (2, 5)) AS views
FROM {{visits_by_gap}}
JOIN (SELECT DISTINCT event_id, created_at, event_type FROM website_event) USING (event_id)
GROUP BY ALL
