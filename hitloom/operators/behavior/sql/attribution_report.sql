WITH converted AS (
    SELECT *, min(created_at) OVER visitor AS first_at,
        max(created_at) FILTER (event_type = 2 AND event_name = 'order_paid')
            OVER visitor AS paid_at
    FROM website_event
    WINDOW visitor AS (PARTITION BY website_id, session_id)
    QUALIFY paid_at IS NOT NULL
), touches AS (
    SELECT *, 'first-click' AS model FROM converted WHERE created_at = first_at
    UNION ALL
    SELECT *, 'last-click' FROM converted WHERE created_at < paid_at
    QUALIFY created_at = max(created_at) OVER (PARTITION BY website_id, session_id)
), sources AS (
    SELECT *, nullif(referrer_domain, regexp_replace(hostname, '^www\.', '')) AS referrer,
        CASE WHEN gclid <> '' THEN 'gclid' WHEN fbclid <> '' THEN 'fbclid'
            WHEN msclkid <> '' THEN 'msclkid' WHEN ttclid <> '' THEN 'ttclid'
            WHEN li_fat_id <> '' THEN 'li_fat_id' WHEN twclid <> '' THEN 'twclid' END AS paidAds
    FROM touches
)
SELECT website_id, model, dimension, value, count(DISTINCT session_id) AS visitors,
    row_number() OVER (
        PARTITION BY website_id, model, dimension ORDER BY visitors DESC, value)::INT AS rank
FROM sources UNPIVOT (value FOR dimension IN (
    referrer, paidAds, utm_source, utm_medium, utm_campaign, utm_content, utm_term))
WHERE value <> ''
GROUP BY website_id, model, dimension, value
QUALIFY rank <= 20
