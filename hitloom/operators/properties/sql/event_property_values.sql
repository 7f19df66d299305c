WITH properties AS {{custom_event_properties}}
SELECT website_id, event_name, data_key, value, count(*) AS total, row_number() OVER (
    PARTITION BY website_id, event_name, data_key ORDER BY count(*) DESC, value)::INT AS rank
FROM {{listed_values}}
GROUP BY website_id, event_name, data_key, value
QUALIFY rank <= 100
