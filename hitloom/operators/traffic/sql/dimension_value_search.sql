SELECT website_id, dimension, value, count(*) AS total,
    row_number() OVER (
        PARTITION BY website_id, dimension ORDER BY count(*) DESC, value)::INT AS rank
FROM website_event
UNPIVOT (value FOR dimension IN (url_path, page_title, referrer_domain, city))
WHERE regexp_matches(lower(value), 'plan|findle|store/|bürg|100%')
    AND (dimension <> 'referrer_domain'
        OR value IS DISTINCT FROM regexp_replace(hostname, '^www\.', ''))
GROUP BY website_id, dimension, value
QUALIFY rank <= 10
