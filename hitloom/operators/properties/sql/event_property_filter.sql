WITH tests AS (
    SELECT website_id, event_id, list(CASE
        WHEN (data_key, data_type) = ('revenue', 2) AND number_value >= 50 THEN 'big'
        WHEN (data_key, data_type) = ('currency', 1) AND string_value <> 'USD' THEN 'foreign'
        WHEN (data_key, data_type) = ('labels', 5) THEN if(
            list_contains(json_extract_string(TRY_CAST(string_value AS JSON), '$[*]'), 'sale'),
            'sale', 'no sale')
        WHEN (data_key, data_type) = ('gift', 3) AND string_value = 'false' THEN 'no gift'
        WHEN (data_key, data_type) = ('renews_on', 4)
            AND timezone('America/New_York', date_value)::DATE > '2026-09-30' THEN 'late'
        WHEN (data_key, data_type) = ('tier', 1) AND string_value ILIKE '%plus%' THEN 'plus'
        END) AS held
    FROM event_data
    GROUP BY ALL
), filters (filter_name, needed) AS (
    VALUES ('big_foreign_orders', ['big', 'foreign']), ('sale_not_gift', ['sale', 'no gift']),
        ('no_sale', ['no sale']), ('late_renewals', ['late', 'plus'])
)
SELECT DISTINCT filter_name, event_id, website_id, session_id, event_name, created_at
FROM website_event
JOIN tests USING (website_id, event_id)
JOIN filters ON list_has_all(held, needed)
WHERE event_type = 2
