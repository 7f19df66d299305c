SELECT *, 1 AS page,
    row_number() OVER (PARTITION BY website_id ORDER BY last_at DESC, session_id)::INT AS rank,
    least(count(*) OVER (PARTITION BY website_id), 10000) AS total,
    count(*) OVER (PARTITION BY website_id) >= 10000 AS is_capped
FROM {{visitor_profiles}}
WHERE concat_ws(' ', distinct_id, city, browser, os, device) ILIKE '%mobile%'
QUALIFY rank <= 20
