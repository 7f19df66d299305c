WITH matches AS (
    SELECT website_id, session_id,
        row_number() OVER (PARTITION BY website_id ORDER BY last_at DESC, session_id)::INT AS rank
    FROM {{visitor_profiles}} SEMI JOIN {{revenue_sessions}} USING (website_id, session_id)
    WHERE concat_ws(' ', browser, os, device, city) ILIKE '%or%'
), items AS (
    SELECT website_id, a.session_id, 'event' AS kind, event_id AS item_id, a.created_at AS item_at,
        coalesce(nullif(a.event_name, ''), a.url_path) AS detail,
        coalesce(property_keys, []) AS property_keys,
        coalesce(property_values, []) AS property_values
    FROM {{visitor_activity}} a LEFT JOIN {{event_property_pivot}} USING (website_id, event_id)
    UNION ALL
    SELECT website_id, session_id, 'property', data_key, created_at, {{pivot_value}}, [], []
    FROM {{upsert_session_properties}}
    UNION ALL
    SELECT website_id, session_id, 'recording', visit_id, started_at, duration_ms::VARCHAR, [], []
    FROM {{replay_list}}
)
SELECT *, ((rank + 19) // 20)::INT AS page FROM matches JOIN items USING (website_id, session_id)
