SELECT DISTINCT event_id, left(c.string_value, 10) AS currency,
    CASE WHEN a.number_value IS NOT NULL THEN TRY_CAST(a.number_value AS DECIMAL(19, 4))
        WHEN regexp_full_match(a.string_value, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(a.string_value AS DECIMAL(19, 4)) END AS revenue,
    website_id, e.session_id, e.event_name, e.created_at
FROM website_event e
JOIN event_data a USING (website_id, event_id)
JOIN event_data c USING (website_id, event_id)
WHERE a.data_key ILIKE '%revenue%' AND c.data_key ILIKE '%currency%'
    AND revenue IS NOT NULL AND currency <> ''
