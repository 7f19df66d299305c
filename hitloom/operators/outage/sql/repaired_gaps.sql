-- The gap of each website with imputed events.
SELECT website_id,
    max(real_at) FILTER (real_at < '2026-03-19 00:00:00+00') AS gap_start,
    min(real_at) FILTER (real_at > '2026-03-19 00:00:00+00') AS gap_end
FROM (SELECT *, if(tag = 'imputed', NULL, created_at) AS real_at FROM website_event)
GROUP BY ALL
HAVING bool_or(tag = 'imputed')
