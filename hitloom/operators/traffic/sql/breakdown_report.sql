WITH cells AS (
    SELECT *, {
        'url_path': url_path, 'country': coalesce(country, ''), 'device': coalesce(device, '')
    } AS cell
    FROM website_event
    WHERE event_type = 1
)
SELECT *, row_number() OVER (
    PARTITION BY website_id
    ORDER BY visitors DESC, pageviews DESC, url_path, country, device)::INT AS rank
FROM {{five_measures}}
QUALIFY rank <= 500
