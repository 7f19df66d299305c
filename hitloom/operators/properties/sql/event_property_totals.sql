SELECT website_id, count(DISTINCT event_id) AS events, count(DISTINCT data_key) AS properties,
    count(*) AS records
FROM event_data SEMI JOIN website_event USING (website_id, event_id)
GROUP BY ALL
