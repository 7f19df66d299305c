WITH live AS (
    SELECT * FROM website_event
    WHERE created_at BETWEEN '2026-04-02 15:30:00+00' AND '2026-04-02 16:00:00+00'
), feed AS (
    SELECT * FROM live
    WHERE event_type <> 5
    QUALIFY row_number() OVER (
        PARTITION BY website_id ORDER BY created_at DESC, event_id DESC) <= 100
), arrivals AS (
    SELECT website_id, session_id, first(country ORDER BY created_at, event_id) AS country
    FROM feed
    GROUP BY ALL
), named AS (
    SELECT website_id, 'url' AS section, url_path AS name FROM feed
    UNION ALL SELECT website_id, 'referrer', referrer_domain FROM feed
    UNION ALL SELECT website_id, 'country', country FROM arrivals
), sums AS (
    SELECT website_id,
        count(*) FILTER (event_type NOT IN (2, 5)) AS views,
        count(DISTINCT (date_trunc('minute', created_at), session_id))
            FILTER (event_type NOT IN (2, 5)) AS visitors,
        count(DISTINCT session_id) FILTER (created_at >= '2026-04-02 15:55:00+00') AS active,
        (SELECT count(*) FROM feed
            WHERE website_id = live.website_id AND event_name <> '') AS events,
        (SELECT count(DISTINCT nullif(country, '')) FROM arrivals
            WHERE website_id = live.website_id) AS countries
    FROM live SEMI JOIN feed USING (website_id)
    GROUP BY website_id
)
SELECT *, count(*) AS total FROM named WHERE name <> '' GROUP BY ALL
UNION ALL
SELECT website_id, 'total', name, total
FROM sums UNPIVOT (total FOR name IN (views, visitors, active, events, countries))
