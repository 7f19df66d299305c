SELECT b.*, 1 AS page,
    row_number() OVER (PARTITION BY website_id ORDER BY b.last_at DESC, session_id)::INT AS rank,
    least(count(*) OVER (PARTITION BY website_id), 10000) AS total,
    count(*) OVER (PARTITION BY website_id) >= 10000 AS is_capped
FROM {{revenue_sessions}} b JOIN {{visitor_profiles}} p USING (website_id, session_id)
WHERE concat_ws(' ', p.city, p.browser, p.os, p.device) ILIKE '%mobile%'
QUALIFY rank <= 20
