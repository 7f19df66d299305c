WITH properties AS (
    SELECT 'event' AS side, filter_name, p.*
    FROM {{custom_event_properties}} p JOIN {{event_property_filter}} USING (website_id, event_id)
    UNION ALL BY NAME
    SELECT 'session' AS side, filter_name, '' AS event_name, p.*
    FROM {{active_properties}} p JOIN {{audience_members}} USING (website_id, session_id)
)
SELECT side, filter_name, 'numbers' AS report, website_id, event_name, data_key, '' AS value,
    period, count(*) AS samples, sum(number_value) AS total, avg(number_value) AS mean,
    median(number_value::DOUBLE) AS median, min(number_value) AS minimum,
    max(number_value) AS maximum
FROM (
    SELECT *, unnest([timezone('UTC', created_at)::DATE::VARCHAR, 'all']) AS period FROM properties
)
WHERE data_type = 2 AND number_value IS NOT NULL
GROUP BY ALL
UNION ALL BY NAME
SELECT side, filter_name, 'values' AS report, website_id, event_name, data_key, value,
    timezone('America/New_York', created_at)::DATE::VARCHAR AS period,
    count(*) FILTER (side = 'event') + count(DISTINCT session_id) FILTER (side = 'session')
        AS samples
FROM {{listed_values}}
WHERE data_type IN (1, 3, 5)
GROUP BY ALL
