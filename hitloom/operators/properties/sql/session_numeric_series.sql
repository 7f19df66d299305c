SELECT website_id, data_key,
    date_trunc('month', timezone('America/New_York', created_at))::DATE AS bucket,
    count(*) AS sessions, sum(number_value) AS total, avg(number_value) AS mean
FROM {{active_properties}}
WHERE data_type = 2 AND number_value IS NOT NULL
GROUP BY ALL
