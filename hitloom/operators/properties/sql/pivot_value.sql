-- How the enclosing query's property row is shown in a pivot.
coalesce(CASE data_type
    WHEN 2 THEN number_value::VARCHAR
    WHEN 4 THEN strftime(timezone('UTC', date_value), '%Y-%m-%dT%H:%M:%SZ')
    ELSE string_value END, '')
