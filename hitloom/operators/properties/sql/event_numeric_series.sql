SELECT website_id, event_name, data_key,
    date_trunc('month', timezone('America/New_York', created_at))::DATE AS bucket,
    count(*) AS samples, sum(number_value) AS total, avg(number_value) AS mean
FROM {{custom_event_properties}}
WHERE data_type = 2 AND number_value IS NOT NULL
GROUP BY ALL
