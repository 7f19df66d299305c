-- Visitors per step of a four-step funnel with a one-hour window, by self-joins of the enclosing
-- query's `matches`.
WITH RECURSIVE reached AS (
    SELECT website_id, session_id, created_at, step FROM matches WHERE step = 1
    UNION
    SELECT website_id, session_id, m.created_at, m.step
    FROM reached r JOIN matches m USING (website_id, session_id)
    WHERE m.step = r.step + 1
        AND epoch_us(m.created_at) - epoch_us(r.created_at) BETWEEN 0 AND 3600000000
), grid AS (
    SELECT *, unnest([1, 2, 3, 4]) AS step FROM (SELECT DISTINCT website_id FROM website_event)
)
SELECT website_id, step, count(DISTINCT session_id) AS visitors,
    visitors / nullif(first(visitors) OVER (PARTITION BY website_id ORDER BY step), 0) AS remaining
FROM grid LEFT JOIN reached USING (website_id, step)
GROUP BY website_id, step
