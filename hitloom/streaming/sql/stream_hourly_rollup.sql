SELECT website_id, session_id, visit_id, event_type, date_trunc('hour', created_at) AS hour_start,
    count(*) AS row_count,
    count(*) FILTER (event_type NOT IN (2, 5)) AS views,
    min(created_at) AS min_time,
    max(created_at) AS max_time,
    first(url_path ORDER BY created_at, event_id) AS entry_url,
    last(url_path ORDER BY created_at, event_id) AS exit_url,
    coalesce(list(url_path ORDER BY url_path) FILTER (url_path <> ''), []) AS url_paths
FROM website_event
GROUP BY ALL
