SELECT website_id, session_id, visit_id, event_type, date_trunc('hour', created_at) AS hour_start,
    coalesce(
        COLUMNS('^(hostname|browser|os|device|screen|language|country|region|city|distinct_id)$'),
        ''
    ) AS '\0',
    count(*) FILTER (event_type NOT IN (2, 5)) AS views,
    min(created_at) AS min_time,
    max(created_at) AS max_time,
    first(url_path ORDER BY created_at, event_id) AS entry_url,
    last(url_path ORDER BY created_at, event_id) AS exit_url,
    list_sort([v FOR v IN list(url_path) IF v <> '']) AS url_paths,
    list_sort([v FOR v IN list(referrer) IF v <> '']) AS referrer_domains,
    list_sort([v FOR v IN list(if(event_type = 2, event_name, '')) IF v <> '']) AS event_names
FROM (
    SELECT *, nullif(referrer_domain, regexp_replace(hostname, '^www\.', '')) AS referrer
    FROM website_event
)
GROUP BY ALL
