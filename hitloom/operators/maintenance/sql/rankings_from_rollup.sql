WITH listed AS (
    SELECT website_id, session_id, 'url_paths' AS list, url_path AS value FROM {{views}}
    UNION ALL
    SELECT website_id, session_id, 'referrer_domains', external_referrer FROM {{views}}
    UNION ALL
    SELECT website_id, session_id, 'event_names', event_name FROM website_event WHERE event_type = 2
)
SELECT website_id, list, value, count(DISTINCT session_id) AS visitors, count(*) AS occurrences,
    row_number() OVER (PARTITION BY website_id, list ORDER BY visitors DESC, value)::INT AS rank
FROM listed
WHERE value <> ''
GROUP BY website_id, list, value
QUALIFY rank <= 500
