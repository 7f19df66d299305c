SELECT website_id, currency, level, coalesce(country, '') AS country,
    if(level = 'region', coalesce(region, ''), '') AS region,
    sum(amount) AS revenue, count(*) AS orders
FROM (SELECT *, unnest(['country', 'region']) AS level FROM {{paid_orders}})
GROUP BY ALL
