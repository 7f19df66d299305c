-- Page views, link clicks and pixel loads, with the referrer unless it is the site itself.
SELECT *,
    CASE WHEN referrer_domain IS DISTINCT FROM regexp_replace(hostname, '^www\.', '')
        THEN nullif(referrer_domain, '') END AS external_referrer
FROM website_event
WHERE event_type NOT IN (2, 5)
