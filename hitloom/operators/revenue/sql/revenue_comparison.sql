WITH periods (period, since, until) AS (
    VALUES ('current', '2026-03-23 00:00:00+00'::TIMESTAMPTZ, '2026-04-05 23:59:59.999+00'::TIMESTAMPTZ),
        ('previous', '2026-03-09 00:01:00+00', '2026-03-23 00:00:59.999+00')
), paid AS (
    SELECT website_id, event_id, period,
        max(number_value) FILTER (data_key = 'revenue' AND number_value > 0) AS amount,
        max(upper(string_value)) FILTER (data_key = 'currency' AND string_value <> '') AS currency
    FROM event_data JOIN periods ON created_at BETWEEN since AND until
    GROUP BY ALL
), seen AS (
    SELECT DISTINCT website_id, event_id, session_id, period,
        count(DISTINCT session_id) OVER (PARTITION BY website_id, period) AS visitors
    FROM {{compared_events}}
)
SELECT website_id, currency, period, visitors, sum(amount) AS revenue, count(*) AS orders,
    count(DISTINCT session_id) AS buyers, avg(amount) AS average_order,
    sum(amount)::DOUBLE / visitors AS revenue_per_visitor
FROM seen JOIN paid USING (website_id, event_id, period)
WHERE amount IS NOT NULL AND currency IS NOT NULL
GROUP BY website_id, currency, period, visitors
