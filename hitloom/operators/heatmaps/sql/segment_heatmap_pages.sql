SELECT website_id, url_path, count(*) AS click_count, count(DISTINCT visit_id) AS visits,
    row_number() OVER (
        PARTITION BY website_id ORDER BY visits DESC, click_count DESC, url_path)::INT AS rank
FROM {{usable_samples}}
SEMI JOIN (FROM website_event WHERE device = 'mobile') USING (website_id, session_id, visit_id)
WHERE mode = 'click' AND url_path NOT ILIKE '%member%'
GROUP BY website_id, url_path
QUALIFY rank <= 100
