SELECT e.*,
    list(data_key ORDER BY data_key, data_type, value) AS property_keys,
    list(data_type ORDER BY data_key, data_type, value) AS property_types,
    list(value ORDER BY data_key, data_type, value) AS property_values
FROM (
    SELECT DISTINCT event_id, website_id, session_id, event_name, url_path, created_at
    FROM website_event
) e
JOIN (
    SELECT DISTINCT website_id, event_id, data_key, data_type, {{pivot_value}} AS value
    FROM event_data
) USING (website_id, event_id)
GROUP BY ALL
