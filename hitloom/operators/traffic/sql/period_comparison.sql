WITH periods AS (
    SELECT *, timezone('UTC', since)::DATE AS first_day, timezone('UTC', till)::DATE AS last_day
    FROM {{compared_periods}}
), facts AS (
    SELECT website_id, session_id, created_at, '' AS currency, NULL AS amount FROM {{views}}
    UNION ALL
    SELECT website_id, session_id, created_at, currency, amount FROM {{paid_orders}}
), totals AS (
    SELECT website_id, currency, period, day_number, count(*) AS row_count,
        count(DISTINCT session_id) AS people, sum(amount) AS amount
    FROM (
        SELECT *, unnest([0, timezone('UTC', created_at)::DATE - first_day + 1]) AS day_number
        FROM facts JOIN periods USING (website_id)
        WHERE created_at BETWEEN since AND till
    )
    GROUP BY ALL
), series AS (
    SELECT website_id, '' AS currency, unnest(['views', 'visitors']) AS measure FROM periods
    UNION
    SELECT website_id, currency, unnest(['revenue', 'orders', 'buyers'])
    FROM totals WHERE currency <> ''
), days AS (
    SELECT website_id, c.first_day, p.first_day AS previous_first_day,
        unnest(range(if(c.since <= c.till, c.last_day - c.first_day + 2, 1)))::INT AS day_number
    FROM periods c JOIN periods p USING (website_id)
    WHERE c.period = 'current' AND p.period = 'previous'
), cells AS (
    SELECT *, CASE WHEN measure = 'revenue' THEN amount
        WHEN measure IN ('views', 'orders') THEN row_count ELSE people END AS figure
    FROM series JOIN days USING (website_id)
    LEFT JOIN totals USING (website_id, currency, day_number)
), compared AS (
    SELECT website_id, measure, currency, day_number,
        first_day + nullif(day_number, 0) - 1 AS bucket,
        previous_first_day + nullif(day_number, 0) - 1 AS previous_bucket,
        coalesce(sum(figure) FILTER (period = 'current'), 0) AS value,
        coalesce(sum(figure) FILTER (period = 'previous'), 0) AS previous_value
    FROM cells
    GROUP BY ALL
)
SELECT *, CASE WHEN previous_value > 0 THEN 100 * (value - previous_value)::DOUBLE / previous_value
    WHEN value > 0 THEN 100 ELSE 0 END AS change
FROM compared
