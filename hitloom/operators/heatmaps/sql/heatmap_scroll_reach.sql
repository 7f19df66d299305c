WITH widths AS (
    SELECT website_id, url_path, visit_id, viewport_w, count(*) AS n, max(scroll_pct) AS deepest
    FROM {{usable_samples}}
    WHERE mode = 'scroll'
    GROUP BY ALL
), visits AS (
    SELECT website_id, url_path, visit_id,
        least(greatest(max(deepest), 0), 100) // 10 * 10 AS depth,
        first({{standard_width}} ORDER BY n DESC, viewport_w) AS width
    FROM widths
    GROUP BY ALL
)
SELECT website_id, url_path, width, band, count(*) AS visits,
    count(*) FILTER (depth = band) AS stopped,
    count(*) FILTER (depth > band) AS passed,
    avg((depth > band)::INT) AS ratio
FROM (SELECT *, unnest(range(0, 100, 10))::INT AS band FROM visits)
GROUP BY ALL
HAVING band <= max(depth)
