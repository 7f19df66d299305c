WITH events AS (
    SELECT DISTINCT *, tag IS NOT DISTINCT FROM 'imputed' AS imputed FROM website_event
), visits AS (
    SELECT website_id, session_id, visit_id, imputed, count(*) AS n,
        epoch_us(min(created_at)) AS began, epoch_us(max(created_at)) AS ended
    FROM events
    GROUP BY ALL
), shapes AS (
    SELECT website_id,
        sum(if(imputed, 0, n))::BIGINT AS real_events,
        count(*) FILTER (NOT imputed) AS real_visits,
        count(*) FILTER (NOT imputed AND n = 1) AS real_bounces,
        sum(if(imputed, 0, (ended - began) // 1000000))::BIGINT AS real_seconds,
        sum(if(imputed, n, 0))::BIGINT AS imputed_events,
        count(*) FILTER (imputed) AS imputed_visits,
        count(*) FILTER (imputed AND n = 1) AS imputed_bounces,
        sum(if(imputed, (ended - began) // 1000000, 0))::BIGINT AS imputed_seconds
    FROM visits
    GROUP BY ALL
)
SELECT *,
    (SELECT count(*) FROM visits a JOIN visits b USING (website_id, session_id, imputed)
        WHERE website_id = g.website_id AND imputed AND a.visit_id < b.visit_id
            AND a.began < b.ended AND b.began < a.ended) AS overlapping_pairs,
    (SELECT count(*) FROM events e ANTI JOIN website_session USING (session_id)
        WHERE e.website_id = g.website_id AND imputed) AS orphans,
    (SELECT count(*) FROM events WHERE website_id = g.website_id AND imputed
        AND (created_at <= gap_start OR created_at >= gap_end)) AS out_of_range
FROM {{repaired_gaps}} g JOIN shapes USING (website_id)
