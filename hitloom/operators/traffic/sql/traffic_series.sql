WITH dated AS (
    SELECT *, timezone('America/New_York', created_at)::DATE AS local_date,
        unnest(['day', 'month']) AS unit
    FROM {{views}}
    WHERE local_date BETWEEN '2026-02-16' AND '2026-04-05'
), grid AS (
    SELECT DISTINCT website_id, unit, date_trunc(unit, d)::DATE AS bucket
    FROM (
        SELECT *, unnest(generate_series(DATE '2026-02-16', DATE '2026-04-05', INTERVAL 1 DAY)) AS d
        FROM (SELECT DISTINCT website_id, unit FROM dated)
    )
), counted AS (
    SELECT website_id, unit, date_trunc(unit, local_date)::DATE AS bucket,
        count(*) AS views, count(DISTINCT session_id) AS visitors
    FROM dated
    GROUP BY ALL
)
SELECT * FROM grid LEFT JOIN counted USING (website_id, unit, bucket)
