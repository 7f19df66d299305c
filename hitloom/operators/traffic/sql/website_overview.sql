WITH periods AS {{compared_periods}}, cells AS (
    SELECT *, {'period': period} AS cell
    FROM {{views}} JOIN periods USING (website_id)
    WHERE created_at BETWEEN since AND till
), filled AS (
    SELECT website_id, period,
        coalesce(COLUMNS('pageviews|visitors|visits|bounces|totaltime'), 0) AS '\0'
    FROM periods LEFT JOIN {{five_measures}} USING (website_id, period)
)
SELECT f.*,
    100 * least(f.bounces, f.visits) / nullif(f.visits, 0) AS bounce_rate,
    f.totaltime / nullif(f.visits, 0) AS mean_duration,
    CASE WHEN f.period = 'previous' THEN NULL
        WHEN p.pageviews > 0 THEN 100 * (f.pageviews - p.pageviews) / p.pageviews
        WHEN f.pageviews > 0 THEN 100
        ELSE 0 END AS pageviews_change
FROM filled f JOIN filled p ON p.website_id = f.website_id AND p.period = 'previous'
