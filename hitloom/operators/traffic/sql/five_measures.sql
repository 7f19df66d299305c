-- The five measures per website and struct `cell` of the rows in the enclosing query's `cells`.
SELECT website_id, unnest(cell),
    sum(n)::BIGINT AS pageviews,
    count(DISTINCT session_id) AS visitors,
    count(DISTINCT visit_id) AS visits,
    count(*) FILTER (n = 1) AS bounces,
    sum(seconds)::BIGINT AS totaltime
FROM (
    SELECT website_id, cell, session_id, visit_id, count(*) AS n,
        (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000 AS seconds
    FROM cells
    GROUP BY ALL
)
GROUP BY website_id, cell
