-- The heatmap samples with all of their geometry.
SELECT *, if(event_type = 1, 'click', 'scroll') AS mode
FROM heatmap_event
WHERE list_count([page_w, page_h, viewport_w, viewport_h]) = 4
    AND ((event_type = 1 AND list_count([x, y, page_x, page_y]) = 4)
        OR (event_type = 2 AND scroll_pct IS NOT NULL))
