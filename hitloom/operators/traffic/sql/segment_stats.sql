WITH v AS {{views}}, cells AS (
    SELECT *, {'segment': 'mobile_shoppers'} AS cell
    FROM v
    WHERE device IN ('mobile', 'tablet')
        AND regexp_matches(url_path, '^/(store|basket)', 'i')
        AND country IS DISTINCT FROM 'US'
    UNION ALL
    SELECT *, {'segment': 'campaigns'}
    FROM v
    WHERE (referrer_domain ILIKE '%findle%' OR utm_medium ILIKE '%mail%'
            OR contains(lower(utm_campaign), '_spring'))
        AND (coalesce(referrer_domain, '') = '' OR external_referrer IS NOT NULL)
    UNION ALL
    SELECT *, {'segment': 'engaged'}
    FROM v
    SEMI JOIN (
        SELECT website_id, session_id, visit_id FROM website_event WHERE event_type = 1
        GROUP BY ALL HAVING count(*) > 1
    ) USING (website_id, session_id, visit_id)
    WHERE url_path NOT ILIKE '%member%'
)
SELECT * REPLACE (if(segment = 'engaged', 0, bounces) AS bounces) FROM {{five_measures}}
