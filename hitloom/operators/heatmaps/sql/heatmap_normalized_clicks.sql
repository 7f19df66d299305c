WITH clicks AS (
    SELECT *, {{standard_width}} AS width FROM {{usable_samples}} WHERE mode = 'click'
)
SELECT *, count(*) AS click_count
FROM (
    SELECT website_id, url_path, width,
        floor(page_x::BIGINT * width / greatest(viewport_w, 1) + 0.5)::BIGINT AS norm_x,
        floor(page_y::BIGINT * width / greatest(viewport_w, 1) + 0.5)::BIGINT AS norm_y,
        count(*) OVER canvas AS width_clicks,
        min(viewport_w) OVER canvas AS min_viewport_w,
        max(viewport_w) OVER canvas AS max_viewport_w
    FROM clicks
    WINDOW canvas AS (PARTITION BY website_id, url_path, width)
)
GROUP BY ALL
