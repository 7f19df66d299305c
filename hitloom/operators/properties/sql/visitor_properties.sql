SELECT website_id, session_id, data_key, data_type,
    if(data_type = 2, replace(string_value, '.0000', ''), string_value) AS value
FROM {{upsert_session_properties}}
