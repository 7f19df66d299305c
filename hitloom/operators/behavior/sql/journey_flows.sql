WITH kept AS (
    SELECT website_id, count(*) AS visits,
        list_filter(opening, lambda label, i: i = 1 OR label <> opening[i - 1]) AS items
    FROM (SELECT website_id, labels[:3] AS opening FROM {{visit_labels}})
    GROUP BY website_id, opening
    QUALIFY row_number() OVER (PARTITION BY website_id ORDER BY count(*) DESC, opening) <= 100
), edges AS (
    SELECT website_id, step, if(step = 1, '', items[step - 1]) AS from_label, items[step] AS label,
        sum(visits)::BIGINT AS edge_visits
    FROM (SELECT *, unnest([1, 2, 3]) AS step FROM kept)
    WHERE label <> ''
    GROUP BY ALL
), steps AS (
    SELECT website_id, step, sum(edge_visits)::BIGINT AS n FROM edges GROUP BY ALL
)
SELECT e.*, s.n AS step_visits, coalesce(100 * (s.n - p.n) / p.n, 0) AS change_pct,
    sum(edge_visits) OVER (PARTITION BY e.website_id, e.step, label)::BIGINT AS node_visits
FROM edges e
JOIN steps s USING (website_id, step)
LEFT JOIN steps p ON p.website_id = e.website_id AND p.step = e.step - 1
