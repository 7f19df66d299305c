WITH samples AS (
    SELECT website_id, lcp AS measured, unnest(['path', 'title', 'device', 'browser']) AS dimension,
        unnest([url_path, page_title, device, browser]) AS stored
    FROM website_event
    WHERE event_type = 5
), summary AS (
    SELECT website_id, dimension, coalesce(stored, '') AS value, count(*) AS samples,
        {{exact_percentiles}} AS p
    FROM samples
    GROUP BY ALL
)
SELECT * EXCLUDE (p), p[1] AS p50, p[2] AS p75, p[3] AS p95, row_number() OVER (
    PARTITION BY website_id, dimension ORDER BY p[2] DESC NULLS LAST, value)::INT AS rank
FROM summary
QUALIFY rank <= 500 OR dimension = 'device'
