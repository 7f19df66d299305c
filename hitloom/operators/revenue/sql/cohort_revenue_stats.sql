SELECT website_id, currency, sum(amount) AS revenue, count(*) AS orders,
    count(DISTINCT session_id) AS buyers, visitors,
    sum(amount)::DOUBLE / visitors AS revenue_per_visitor
FROM {{paid_orders}}
SEMI JOIN (FROM website_event WHERE event_name = 'basket_add') USING (website_id, session_id)
JOIN (SELECT website_id, count(DISTINCT session_id) AS visitors FROM website_event GROUP BY ALL)
    USING (website_id)
WHERE device IS DISTINCT FROM 'desktop'
GROUP BY website_id, currency, visitors
