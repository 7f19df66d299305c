SELECT website_id, date_trunc('minute', created_at) + to_minutes(ahead) AS window_end,
    count(DISTINCT session_id) AS active_visitors
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS ahead FROM website_event)
GROUP BY ALL
