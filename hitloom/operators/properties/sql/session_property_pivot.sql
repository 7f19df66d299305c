SELECT website_id, session_id,
    max(distinct_id) FILTER (data_key = 'tier') AS distinct_id,
    max(created_at) FILTER (data_key = 'tier') AS written_at,
    list(data_key ORDER BY data_key) AS property_keys,
    list(data_type ORDER BY data_key) AS property_types,
    list({{pivot_value}} ORDER BY data_key) AS property_values
FROM {{active_properties}}
GROUP BY ALL
HAVING bool_or(data_key = 'tier')
