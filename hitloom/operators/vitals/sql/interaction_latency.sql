SELECT website_id, load_id, count(*) AS interactions,
    list(duration ORDER BY duration DESC)[count(*) // 50 + 1] AS inp
FROM (
    SELECT website_id, load_id, interaction_id, max(duration_ms) AS duration
    FROM perf_entry
    WHERE entry_type = 'event' AND interaction_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
