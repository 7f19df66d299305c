SELECT website_id, session_id, sum(amount) AS revenue, first_at, last_at, visits, views, events,
    p.browser, p.device, p.country, p.city
FROM {{paid_orders}} JOIN {{visitor_profiles}} p USING (website_id, session_id)
WHERE currency = 'USD'
GROUP BY ALL
