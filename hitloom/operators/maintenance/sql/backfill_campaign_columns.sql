WITH needy AS (
    SELECT DISTINCT event_id, website_id, url_query
    FROM website_event
    WHERE COLUMNS('^utm_|clk?id$|^li_fat_id$') IS NULL
), named AS (
    SELECT *, unnest(['utm_source', 'utm_medium', 'utm_campaign', 'utm_content', 'utm_term',
        'gclid', 'fbclid', 'msclkid', 'ttclid', 'li_fat_id', 'twclid']) AS name
    FROM needy
), found AS (
    SELECT event_id, website_id, name,
        left(regexp_extract(url_query, '(^|[&?])' || name || '=([^&]+)', 2, 'i'), 255) AS value
    FROM named
    WHERE value <> ''
)
PIVOT found
ON name IN ('utm_source', 'utm_medium', 'utm_campaign', 'utm_content', 'utm_term',
    'gclid', 'fbclid', 'msclkid', 'ttclid', 'li_fat_id', 'twclid')
USING max(value)
