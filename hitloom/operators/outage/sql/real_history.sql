-- The distinct real events that the outage model learns from.
SELECT DISTINCT *
FROM website_event
WHERE tag IS DISTINCT FROM 'imputed'
    AND created_at >= '2026-02-16 00:00:00+00' AND created_at < '2026-04-06 00:00:00+00'
