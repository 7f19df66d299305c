SELECT website_id, event_name, data_key, period, count(*) AS samples,
    sum(number_value) AS total, avg(number_value) AS mean, median(number_value::DOUBLE) AS median,
    min(number_value) AS minimum, max(number_value) AS maximum
FROM (
    SELECT *, unnest([timezone('UTC', created_at)::DATE::VARCHAR, 'all']) AS period
    FROM {{custom_event_properties}}
)
WHERE data_type = 2 AND number_value IS NOT NULL
GROUP BY ALL
