-- The distinct events with a positive amount and a currency.
SELECT DISTINCT e.*, amount, currency
FROM website_event e
JOIN (
    SELECT website_id, event_id, max(number_value) AS amount
    FROM event_data WHERE data_key = 'revenue' AND number_value > 0 GROUP BY ALL
) USING (website_id, event_id)
JOIN (
    SELECT website_id, event_id, max(upper(string_value)) AS currency
    FROM event_data WHERE data_key = 'currency' AND string_value <> '' GROUP BY ALL
) USING (website_id, event_id)
