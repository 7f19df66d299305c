SELECT *, row_number() OVER (
    PARTITION BY website_id, data_key ORDER BY activity DESC, value)::INT AS rank
FROM (
    SELECT website_id, data_key, string_value AS value, count(*) AS sessions,
        sum(COLUMNS('^(activity|visits|views|events)$'))::BIGINT AS '\0'
    FROM {{active_properties}}
    WHERE data_type = 1 AND string_value <> ''
    GROUP BY ALL
)
QUALIFY rank <= 100
