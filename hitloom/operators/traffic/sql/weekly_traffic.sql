WITH counted AS (
    SELECT website_id,
        dayofweek(timezone('America/New_York', created_at)) * 24
            + hour(timezone('America/New_York', created_at)) AS cell,
        count(DISTINCT session_id) AS visitors
    FROM {{views}}
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(168)) AS cell FROM (SELECT DISTINCT website_id FROM counted)
)
SELECT website_id, (cell // 24)::INT AS weekday, (cell % 24)::INT AS hour_of_day,
    coalesce(visitors, 0) AS visitors
FROM grid LEFT JOIN counted USING (website_id, cell)
