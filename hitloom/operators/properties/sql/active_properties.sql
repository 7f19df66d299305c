-- The current properties of visitors with activity, beside that activity.
SELECT *
FROM {{upsert_session_properties}}
JOIN (
    SELECT website_id, session_id, count(*) AS activity, count(DISTINCT visit_id) AS visits,
        count(*) FILTER (event_type = 1) AS views, count(*) FILTER (event_type = 2) AS events
    FROM website_event
    WHERE event_type <> 5
    GROUP BY ALL
) USING (website_id, session_id)
