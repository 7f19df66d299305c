WITH facts AS (
    SELECT 'website_event' AS table_name, website_id, created_at FROM website_event
    UNION ALL SELECT 'website_session', website_id, created_at FROM website_session
    UNION ALL SELECT 'event_data', website_id, created_at FROM event_data
    UNION ALL SELECT 'session_data', website_id, created_at FROM session_data
    UNION ALL SELECT 'heatmap_event', website_id, created_at FROM heatmap_event
    UNION ALL SELECT 'session_replay', website_id, created_at FROM session_replay
), marked AS (
    SELECT *,
        CASE WHEN deleted_at IS NOT NULL THEN 'delete' WHEN reset_at IS NOT NULL THEN 'reset'
            ELSE 'keep' END AS action,
        action = 'delete' OR (action = 'reset' AND coalesce(created_at < reset_at, true)) AS removed
    FROM facts LEFT JOIN traffic_source ON source_id = website_id AND kind = 'website'
)
SELECT table_name, website_id, action, count(*) AS rows_before,
    count(*) FILTER (removed) AS rows_removed, count(*) FILTER (NOT removed) AS rows_after
FROM marked
GROUP BY ALL
