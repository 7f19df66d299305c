-- The marketing channel of every distinct event; null if it has none.
WITH events AS (
    SELECT DISTINCT event_id,
        coalesce(COLUMNS('^(url_query|utm_medium|utm_source|referrer_domain|hostname)$'), '')
            AS '\0'
    FROM website_event
), labels AS (
    SELECT event_id, arg_min(label, rule_id) AS label
    FROM events UNPIVOT (text FOR field IN (url_query, utm_medium, utm_source, referrer_domain))
    JOIN match_rule USING (field)
    WHERE kind = 'channel' AND label IS NOT NULL AND contains(lower(text), lower(pattern))
    GROUP BY ALL
)
SELECT event_id, CASE
    WHEN referrer_domain = '' AND url_query = '' THEN 'direct'
    WHEN label IN ('Search', 'Social', 'Shopping', 'Video') THEN
        if(regexp_matches(lower(utm_medium), 'cp|ppc|retargeting|paid'), 'paid', 'organic') || label
    WHEN label IS NOT NULL THEN label
    WHEN referrer_domain NOT IN ('', regexp_replace(hostname, '^www\.', '')) THEN 'referral'
    END AS channel
FROM events LEFT JOIN labels USING (event_id)
