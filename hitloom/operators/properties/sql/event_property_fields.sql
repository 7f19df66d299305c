SELECT website_id, data_key, data_type, count(*) AS total
FROM event_data SEMI JOIN website_event USING (website_id, event_id)
GROUP BY ALL
