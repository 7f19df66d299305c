WITH history AS {{real_history}}, gaps AS (
    SELECT website_id, max(created_at) AS last_at,
        max(created_at) FILTER (created_at < '2026-03-19 00:00:00+00') AS gap_start,
        min(created_at) FILTER (created_at > '2026-03-19 00:00:00+00') AS gap_end
    FROM history
    GROUP BY ALL
), hours AS (
    SELECT *, TIMESTAMPTZ '2026-02-16 00:00:00+00' + to_hours(unnest(range(49 * 24))) AS hour_start
    FROM gaps
    WHERE gap_start < gap_end
), counted AS (
    SELECT website_id, date_trunc('hour', created_at) AS hour_start, count(*) AS events,
        count(DISTINCT visit_id) AS visits
    FROM history
    GROUP BY ALL
)
SELECT website_id, hour_start, gap_start, gap_end,
    coalesce(events, 0) AS events, coalesce(visits, 0) AS visits
FROM hours LEFT JOIN counted USING (website_id, hour_start)
WHERE hour_start::DATE <> '2026-04-02'
    AND (hour_start + INTERVAL 1 HOUR <= gap_start
        OR (hour_start >= gap_end AND hour_start + INTERVAL 1 HOUR <= last_at))
