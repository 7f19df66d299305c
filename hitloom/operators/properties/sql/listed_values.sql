-- Each non-null value of the enclosing query's `properties`; arrays give their elements.
SELECT * FROM (
    SELECT *, unnest(CASE data_type
        WHEN 2 THEN [replace(string_value, '.0000', '')]
        WHEN 4 THEN [strftime(timezone('UTC', date_value), '%Y-%m-%dT%H:00:00Z')]
        WHEN 5 THEN json_extract_string(TRY_CAST(string_value AS JSON), '$[*]')
        ELSE [string_value] END) AS value
    FROM properties
)
WHERE value IS NOT NULL
