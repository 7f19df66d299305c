WITH events AS (
    SELECT website_id, count(*) AS event_rows,
        min(created_at) FILTER (created_at >= '2000-01-01 00:00:00+00') AS first_at,
        max(created_at) FILTER (created_at >= '2000-01-01 00:00:00+00') AS last_at,
        count(*) FILTER (event_type = 1) AS pageviews,
        count(*) FILTER (event_type = 2) AS custom_events,
        count(DISTINCT session_id) FILTER (event_type <> 5) AS visitors,
        count(DISTINCT visit_id) FILTER (event_type <> 5) AS visits,
        count(DISTINCT country) FILTER (event_type <> 5 AND country <> '') AS countries,
        count(DISTINCT session_id) FILTER (event_type = 2) AS event_visitors,
        count(DISTINCT visit_id) FILTER (event_type = 2) AS event_visits,
        count(DISTINCT event_name) FILTER (event_type = 2 AND event_name <> '') AS event_names,
        count(DISTINCT event_id) FILTER (has_data) AS events_with_data
    FROM website_event
    LEFT JOIN (SELECT DISTINCT website_id, event_id, true AS has_data FROM event_data)
        USING (website_id, event_id)
    GROUP BY ALL
), properties AS (
    SELECT website_id, count(*) AS property_rows, count(DISTINCT data_key) AS property_keys
    FROM event_data
    GROUP BY ALL
)
SELECT website_id, first_at, last_at,
    coalesce(COLUMNS(* EXCLUDE (website_id, first_at, last_at)), 0) AS '\0'
FROM events FULL JOIN properties USING (website_id)
