WITH properties AS {{active_properties}}
SELECT website_id, data_key, value, timezone('America/New_York', created_at)::DATE AS local_date,
    count(DISTINCT session_id) AS sessions
FROM {{listed_values}}
WHERE data_type IN (1, 3, 5)
GROUP BY ALL
