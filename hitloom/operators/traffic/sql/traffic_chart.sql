WITH counted AS (
    SELECT website_id, period, date_trunc('hour', timezone('UTC', created_at)) AS bucket,
        count(*) AS views, count(DISTINCT session_id) AS visitors
    FROM {{compared_events}}
    WHERE event_type NOT IN (2, 5)
    GROUP BY ALL
), grid AS (
    SELECT website_id, period, unnest(CASE period
        WHEN 'current' THEN range(TIMESTAMP '2026-03-23', TIMESTAMP '2026-04-06', INTERVAL 1 HOUR)
        ELSE generate_series(TIMESTAMP '2026-03-09', TIMESTAMP '2026-03-23', INTERVAL 1 HOUR)
    END) AS bucket
    FROM (SELECT DISTINCT website_id, period FROM counted)
)
SELECT *, 'hour' AS unit FROM grid LEFT JOIN counted USING (website_id, period, bucket)
