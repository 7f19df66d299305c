WITH cells AS (
    SELECT *, {'channel': coalesce(first(channel) OVER (
        PARTITION BY website_id, session_id, visit_id
        ORDER BY channel IS NULL, created_at, event_id), 'direct')} AS cell
    FROM {{views}} JOIN {{event_channels}} USING (event_id)
)
SELECT * FROM {{five_measures}}
