WITH history AS {{real_history}}, gaps AS (
    SELECT website_id,
        max(created_at) FILTER (created_at < '2026-03-19 00:00:00+00') AS gap_start,
        min(created_at) FILTER (created_at > '2026-03-19 00:00:00+00') AS gap_end,
        gap_start - to_days(greatest(gap_end::DATE - gap_start::DATE, 1)::INT) AS window_start
    FROM history
    GROUP BY website_id HAVING gap_start < gap_end
), rated AS (
    SELECT e.website_id, e.session_id, min(e.created_at)::DATE AS first_date,
        count(DISTINCT e.created_at::DATE) AS active_days,
        greatest(count(DISTINCT visit_id) / active_days, 0.25) AS intensity,
        (active_days - 0.5::DOUBLE) / (2 + min(gap_start)::DATE - first_date) AS return_rate,
        count(s.session_id) > 0 AS is_stored,
        count(*) FILTER (e.created_at >= window_start AND s.created_at < window_start) > 0 AS came_back
    FROM history e JOIN gaps USING (website_id)
    LEFT JOIN website_session s ON s.session_id = e.session_id
    WHERE e.created_at < gap_start
    GROUP BY e.website_id, e.session_id
), first_days AS (
    SELECT website_id, session_id, created_at::DATE AS first_date,
        count(DISTINCT visit_id) AS first_day_visits
    FROM history
    GROUP BY ALL
), needs AS (
    SELECT website_id, max(target_visitors - target_new) AS needed
    FROM {{outage_visitor_targets}}
    GROUP BY ALL
)
SELECT website_id, session_id, first_date, active_days, first_day_visits, intensity, return_rate,
    is_stored AND row_number() OVER (
        PARTITION BY website_id, is_stored ORDER BY return_rate DESC, session_id
    ) <= greatest(sum(came_back::INT) OVER (PARTITION BY website_id), needed) AS in_core
FROM rated JOIN first_days USING (website_id, session_id, first_date)
LEFT JOIN needs USING (website_id)
