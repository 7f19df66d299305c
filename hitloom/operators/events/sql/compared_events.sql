-- The events of the last two weeks and of the period of as many whole minutes before them.
SELECT *, 'current' AS period FROM website_event
WHERE created_at BETWEEN '2026-03-23 00:00:00+00' AND '2026-04-05 23:59:59.999+00'
UNION ALL
SELECT *, 'previous' FROM website_event
WHERE created_at BETWEEN '2026-03-09 00:01:00+00' AND '2026-03-23 00:00:59.999+00'
