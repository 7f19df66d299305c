SELECT website_id, filter_name, count(*) AS activity, count(DISTINCT session_id) AS visitors,
    count(DISTINCT visit_id) AS visits
FROM website_event
JOIN {{audience_members}} USING (website_id, session_id)
WHERE event_type <> 5
GROUP BY ALL
