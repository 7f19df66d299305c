WITH arrivals AS (
    SELECT DISTINCT ON (website_id, session_id) * FROM website_event ORDER BY created_at, event_id
), sources AS (
    SELECT website_id, session_id, unnest(['referrer', 'channel']) AS dimension,
        unnest([coalesce(referrer_domain, ''), coalesce(channel, 'Unknown')]) AS value
    FROM arrivals JOIN {{event_channels}} USING (event_id)
)
SELECT website_id, currency, dimension, value, sum(amount) AS revenue,
    count(DISTINCT session_id) AS buyers
FROM {{paid_orders}} JOIN sources USING (website_id, session_id)
GROUP BY ALL
