WITH RECURSIVE shifts AS (
    SELECT *, row_number() OVER (PARTITION BY website_id, load_id ORDER BY start_ms, entry_id) AS n
    FROM (SELECT DISTINCT * FROM perf_entry)
    WHERE entry_type = 'layout-shift' AND isfinite(shift_value) AND had_recent_input IS NOT TRUE
), walked AS (
    SELECT *, 1 AS burst, start_ms AS burst_start FROM shifts WHERE n = 1
    UNION ALL
    SELECT s.*, burst + (NOT joins)::INT, if(joins, burst_start, s.start_ms)
    FROM walked w
    JOIN shifts s ON s.website_id = w.website_id AND s.load_id = w.load_id AND s.n = w.n + 1,
    LATERAL (
        SELECT s.start_ms < w.start_ms + w.duration_ms + 1000
            AND s.start_ms < burst_start + 5000 AS joins
    )
)
SELECT website_id, load_id, sum(members)::BIGINT AS shifts, count(*) AS bursts, max(score) AS cls
FROM (
    SELECT website_id, load_id, burst, count(*) AS members, sum(shift_value) AS score
    FROM walked
    GROUP BY ALL
)
GROUP BY ALL
