SELECT *, row_number() OVER (
    PARTITION BY website_id, url_path
    ORDER BY click_count DESC, x, y, page_x, page_y, page_w, page_h, viewport_w, viewport_h
)::INT AS rank
FROM (
    SELECT website_id, url_path, x, y, page_x, page_y, page_w, page_h, viewport_w, viewport_h,
        count(*) AS click_count
    FROM {{usable_samples}}
    WHERE mode = 'click'
    GROUP BY ALL
)
QUALIFY rank <= 5000
