SELECT website_id, date_trunc('minute', created_at) AS minute_start, count(*) AS views,
    count(DISTINCT session_id) AS visitors
FROM {{views}}
GROUP BY ALL
