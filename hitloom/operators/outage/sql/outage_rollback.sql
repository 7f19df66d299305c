WITH sessions AS (
    SELECT g.*, count(session_id) AS sessions,
        count(*) FILTER (created_at > gap_start AND created_at < gap_end) AS sessions_removed
    FROM {{repaired_gaps}} g LEFT JOIN website_session USING (website_id)
    GROUP BY ALL
)
SELECT s.* EXCLUDE (sessions), sessions - sessions_removed AS sessions_kept,
    count(*) FILTER (tag = 'imputed') AS events_removed,
    count(*) FILTER (tag IS DISTINCT FROM 'imputed') AS events_kept
FROM sessions s JOIN website_event USING (website_id)
GROUP BY ALL
