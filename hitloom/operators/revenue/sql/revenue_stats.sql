SELECT website_id, currency, sum(amount) AS revenue, count(*) AS orders,
    count(DISTINCT session_id) AS buyers, avg(amount) AS average_order, visitors,
    sum(amount)::DOUBLE / visitors AS revenue_per_visitor
FROM {{paid_orders}}
JOIN (SELECT website_id, count(DISTINCT session_id) AS visitors FROM website_event GROUP BY ALL)
    USING (website_id)
GROUP BY website_id, currency, visitors
