-- Each visit's labels in order: an event's name, else its path.
SELECT website_id, visit_id,
    list(if(event_name <> '', event_name, url_path) ORDER BY created_at, event_id) AS labels
FROM website_event
GROUP BY ALL
