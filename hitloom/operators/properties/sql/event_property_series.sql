WITH properties AS {{custom_event_properties}}
SELECT website_id, event_name, data_key, value,
    timezone('America/New_York', created_at)::DATE AS local_date, count(*) AS total
FROM {{listed_values}}
WHERE data_type IN (1, 3, 5)
GROUP BY ALL
