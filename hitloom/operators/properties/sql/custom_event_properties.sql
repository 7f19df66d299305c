-- The property rows of custom events, under their event's name.
SELECT d.* REPLACE (coalesce(e.event_name, '') AS event_name)
FROM event_data d
JOIN (SELECT DISTINCT website_id, event_id, event_name FROM website_event WHERE event_type = 2) e
    USING (website_id, event_id)
