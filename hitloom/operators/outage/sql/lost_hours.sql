-- The hours that overlap a gap, with their lost part and their target.
WITH observed AS {{observed_calendar}}, totals AS (
    SELECT website_id, gap_start, gap_end, d, weekday, sum(events) / sum(share) AS total
    FROM observed JOIN {{hour_shares}} USING (website_id, weekend, hour_of_day)
    WHERE NOT weekend
    GROUP BY ALL
    HAVING round(sum(share), 9) > 0.4
), levels AS (
    SELECT *, d - DATE '2026-01-01' AS x, total * avg(total) OVER (PARTITION BY website_id)
        / nullif(avg(total) OVER (PARTITION BY website_id, weekday), 0) AS level
    FROM totals
), trends AS (
    SELECT website_id, avg(level) AS usual,
        avg(x) FILTER (d < gap_start::DATE) AS x0, avg(level) FILTER (d < gap_start::DATE) AS y0,
        avg(x) FILTER (d > gap_end::DATE) AS x1, avg(level) FILTER (d > gap_end::DATE) AS y1
    FROM levels
    WHERE level IS NOT NULL
    GROUP BY ALL
), hours AS (
    SELECT *, isodow(hour_start) AS weekday, hour(hour_start) AS hour_of_day,
        hour_start::DATE - DATE '2026-01-01' AS x, greatest(hour_start, gap_start) AS lost_from,
        (epoch_us(least(hour_start + INTERVAL 1 HOUR, gap_end)) - epoch_us(lost_from)) / 1e6
            AS lost_seconds
    FROM (
        SELECT *,
            unnest(range(date_trunc('hour', gap_start), gap_end, INTERVAL 1 HOUR)) AS hour_start
        FROM (SELECT DISTINCT website_id, gap_start, gap_end FROM observed)
    )
)
SELECT hours.*, lost_seconds / 3600 AS lost_fraction,
    CASE WHEN x0 IS NULL OR x1 IS NULL THEN 1
        WHEN x <= x0 THEN y0 / usual
        WHEN x >= x1 THEN y1 / usual
        ELSE (y0 + (y1 - y0) * (x - x0) / (x1 - x0)) / usual END AS trend_factor,
    floor(round(expected_events * lost_fraction * trend_factor, 9) + 0.5)::BIGINT AS target_events
FROM hours
JOIN {{seasonal_baseline}} USING (website_id, weekday, hour_of_day)
LEFT JOIN trends USING (website_id)
