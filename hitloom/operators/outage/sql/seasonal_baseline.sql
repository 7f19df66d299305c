WITH observed AS {{observed_calendar}}, shares AS {{hour_shares}}, levels AS (
    SELECT website_id, weekday, sum(events) / nullif(sum(share), 0) AS level
    FROM observed LEFT JOIN shares USING (website_id, weekend, hour_of_day)
    GROUP BY ALL
), means AS (
    SELECT website_id, weekday, hour_of_day, count(*) AS n, avg(events) AS mean
    FROM observed
    GROUP BY ALL
), grid AS (
    SELECT website_id, (cell // 24 + 1)::INT AS weekday, (cell % 24)::INT AS hour_of_day,
        weekday > 5 AS weekend
    FROM (SELECT *, unnest(range(168)) AS cell FROM (SELECT DISTINCT website_id FROM observed))
)
SELECT website_id, weekday, hour_of_day, coalesce(n, 0) AS observed_hours,
    coalesce(mean, level * share, 0) AS expected_events, n IS NULL AS extrapolated
FROM grid
LEFT JOIN means USING (website_id, weekday, hour_of_day)
LEFT JOIN levels USING (website_id, weekday)
LEFT JOIN shares USING (website_id, weekend, hour_of_day)
