WITH sales AS (
    SELECT website_id, coalesce(event_name, '') AS event_name, amount,
        timezone('America/New_York', created_at)::DATE AS local_date
    FROM {{paid_orders}}
    WHERE currency = 'USD' AND local_date BETWEEN '2026-02-16' AND '2026-04-05'
), grid AS (
    SELECT *, DATE '2026-02-16' + unnest(range(49))::INT AS local_date
    FROM (SELECT DISTINCT website_id, event_name FROM sales)
)
SELECT website_id, event_name, local_date, coalesce(sum(amount), 0) AS revenue,
    count(amount) AS orders,
    if(local_date <= '2026-04-02',
        sum(revenue) OVER (PARTITION BY website_id ORDER BY local_date), NULL) AS cumulative
FROM grid LEFT JOIN sales USING (website_id, event_name, local_date)
GROUP BY website_id, event_name, local_date
