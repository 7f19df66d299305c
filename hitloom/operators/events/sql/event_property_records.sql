SELECT *, 1 AS page,
    row_number() OVER (
        PARTITION BY website_id ORDER BY created_at DESC, event_id DESC)::INT AS rank,
    least(count(*) OVER (PARTITION BY website_id), 10000) AS total,
    count(*) OVER (PARTITION BY website_id) >= 10000 AS is_capped
FROM {{event_property_pivot}}
QUALIFY rank <= 20
