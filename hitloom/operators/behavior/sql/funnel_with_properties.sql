WITH texts AS (
    SELECT *, if(data_type = 2, replace(string_value, '.0000', ''), string_value) AS text
    FROM event_data
), matches AS (
    SELECT *, 1 AS step FROM website_event
    WHERE starts_with(url_path, '/store') AND device IN ('mobile', 'laptop')
    UNION ALL
    SELECT *, 2 FROM website_event
    SEMI JOIN (FROM texts WHERE data_key = 'quantity' AND text = '1') USING (website_id, event_id)
    WHERE event_name = 'basket_add'
    UNION ALL
    SELECT *, 3 FROM website_event WHERE ends_with(url_path, 'pay')
    UNION ALL
    SELECT *, 4 FROM website_event
    SEMI JOIN (FROM texts WHERE data_key = 'tier' AND text ILIKE '%plus%')
        USING (website_id, event_id)
    WHERE starts_with(event_name, 'order_')
)
SELECT * FROM {{funnel_counts}}
