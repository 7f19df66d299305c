WITH days AS (
    SELECT website_id, scope, data_key, timezone('UTC', date_value)::DATE AS d, count(*) AS n
    FROM (
        SELECT *, 'event' AS scope FROM {{custom_event_properties}}
        UNION ALL BY NAME
        SELECT *, 'session' AS scope FROM {{active_properties}}
    )
    WHERE data_type = 4 AND date_value IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT website_id, scope, data_key, min(d) AS earliest, max(d) AS latest,
        first(d ORDER BY n DESC, d DESC) AS busiest,
        CASE WHEN max(d) - min(d) <= 45 THEN 'day' WHEN max(d) - min(d) <= 180 THEN 'week'
            WHEN max(d) - min(d) <= 730 THEN 'month' ELSE 'year' END AS unit
    FROM days
    GROUP BY ALL
)
SELECT spans.*, sum(n)::BIGINT AS total,
    if(unit = 'week', d - dayofweek(d)::INT, date_trunc(unit, d)::DATE) AS bucket
FROM days JOIN spans USING (website_id, scope, data_key)
GROUP BY ALL
