WITH openings AS (
    SELECT website_id, labels[:5] AS opening, unnest(['all', 'from_home', 'to_order']) AS variant
    FROM {{visit_labels}}
)
SELECT website_id, variant, count(*) AS visits,
    list_filter(opening, lambda label, i: i = 1 OR label <> opening[i - 1]) AS items,
    row_number() OVER (
        PARTITION BY website_id, variant ORDER BY count(*) DESC, opening)::INT AS rank
FROM openings
WHERE variant = 'all'
    OR (variant = 'from_home' AND opening[1] = '/')
    OR (variant = 'to_order' AND opening[-1] = 'order_paid')
GROUP BY website_id, variant, opening
QUALIFY rank <= 100
