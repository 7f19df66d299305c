SELECT website_id, field, value, count(*) AS views,
    row_number() OVER (PARTITION BY website_id, field ORDER BY count(*) DESC, value)::INT AS rank
FROM website_event
UNPIVOT (value FOR field IN (utm_source, utm_medium, utm_campaign, utm_content, utm_term))
WHERE event_type = 1 AND value <> ''
GROUP BY website_id, field, value
QUALIFY rank <= 50
