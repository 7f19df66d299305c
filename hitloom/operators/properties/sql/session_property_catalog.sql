SELECT website_id, data_key, data_type, count(*) AS sessions,
    count(*) FILTER (has_tier) AS sessions_with_tier,
    row_number() OVER (
        PARTITION BY website_id ORDER BY count(*) DESC, data_key, data_type)::INT AS rank
FROM (
    SELECT *, bool_or(data_key = 'tier') OVER (PARTITION BY website_id, session_id) AS has_tier
    FROM {{active_properties}}
)
GROUP BY website_id, data_key, data_type
QUALIFY rank <= 500
