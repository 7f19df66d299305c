WITH history AS {{real_history}}, traffic AS (
    SELECT e.website_id, e.created_at::DATE AS day, count(*) AS events,
        count(DISTINCT session_id) AS visitors,
        count(DISTINCT session_id) FILTER (s.created_at::DATE = e.created_at::DATE) AS arrivals
    FROM history e LEFT JOIN website_session s USING (session_id)
    GROUP BY ALL
), whole_days AS (
    SELECT website_id, hour_start::DATE AS day FROM {{outage_coverage}}
    GROUP BY ALL HAVING count(*) = 24
), ratios AS (
    SELECT website_id, isodow(day) > 5 OR day = '2026-04-02' AS day_off,
        avg(events / visitors) AS events_per_visitor, avg(arrivals / visitors) AS new_share
    FROM traffic JOIN whole_days USING (website_id, day)
    GROUP BY ALL
), lost AS (
    SELECT website_id, hour_start::DATE AS day, sum(target_events)::BIGINT AS target_events
    FROM {{outage_targets}}
    GROUP BY ALL
)
SELECT lost.website_id, day AS gap_date, target_events, events_per_visitor, new_share,
    events IS NOT NULL AS border_day,
    greatest(floor(round(target_events / events_per_visitor, 9) + 0.5), 1)::BIGINT AS target_visitors,
    if(border_day, 0, floor(round(target_visitors * new_share, 9) + 0.5))::BIGINT AS target_new
FROM lost LEFT JOIN traffic USING (website_id, day)
JOIN ratios ON ratios.website_id = lost.website_id AND day_off = (isodow(day) > 5 OR day = '2026-04-02')
WHERE target_events > 0
