WITH pages AS (
    SELECT website_id, mode, url_path, count(*) AS samples, count(DISTINCT visit_id) AS visits
    FROM {{usable_samples}}
    GROUP BY ALL
), viewports AS (
    SELECT DISTINCT ON (website_id, mode, url_path) website_id, mode, url_path,
        viewport_w, viewport_h, max(page_w) AS page_w, max(page_h) AS page_h
    FROM {{usable_samples}}
    GROUP BY website_id, mode, url_path, viewport_w, viewport_h
    ORDER BY if(mode = 'click', count(*), count(DISTINCT visit_id)) DESC, viewport_w, viewport_h
)
SELECT *, row_number() OVER (
    PARTITION BY website_id, mode ORDER BY visits DESC, samples DESC, url_path)::INT AS rank
FROM pages JOIN viewports USING (website_id, mode, url_path)
QUALIFY rank <= 100
