SELECT table_name, website_id, timezone('UTC', created_at)::DATE AS event_date,
    count(*) AS row_count, count(DISTINCT session_id) AS sessions,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM (
    SELECT 'website_event' AS table_name, website_id, session_id, created_at FROM website_event
    UNION ALL SELECT 'event_data', website_id, session_id, created_at FROM event_data
    UNION ALL SELECT 'revenue', website_id, session_id, created_at FROM {{paid_orders}}
)
GROUP BY ALL
