WITH limits (metric, good, fair) AS (
    VALUES ('lcp', 2500, 4000), ('inp', 200, 500), ('cls', 0.1, 0.25), ('fcp', 1800, 3000),
        ('ttfb', 800, 1800)
), summary AS (
    SELECT website_id, metric, count(*) AS samples, coalesce({{exact_percentiles}}, [0, 0, 0]) AS p
    FROM website_event UNPIVOT INCLUDE NULLS (measured FOR metric IN (lcp, inp, cls, fcp, ttfb))
    WHERE event_type = 5
    GROUP BY ALL
)
SELECT website_id, metric, samples, p[1] AS p50, p[2] AS p75, p[3] AS p95,
    CASE WHEN p75 <= good THEN 'good' WHEN p75 <= fair THEN 'needs-improvement' ELSE 'poor' END
        AS rating
FROM summary JOIN limits USING (metric)
