WITH totals AS (
    SELECT website_id, 'events' AS report, event_name AS value, count(*) AS total
    FROM website_event
    WHERE event_type = 2
    GROUP BY ALL
    UNION ALL
    SELECT website_id, report, value, count(DISTINCT session_id)
    FROM (
        SELECT *,
            unnest(['pages', 'referrers', 'browsers', 'os', 'devices', 'countries']) AS report,
            unnest([url_path, external_referrer, browser, os, device, country]) AS value
        FROM {{views}}
    )
    GROUP BY ALL
)
SELECT website_id, report, total,
    if(left(value, 1) IN ('=', '+', '-', '@', chr(9), chr(13)), '''' || value, value) AS name,
    row_number() OVER (PARTITION BY website_id, report ORDER BY total DESC, value)::INT AS rank
FROM totals
WHERE value <> ''
QUALIFY rank <= 500
