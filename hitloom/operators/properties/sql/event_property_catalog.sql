SELECT *,
    sum(total) OVER (PARTITION BY website_id, data_key, data_type)::BIGINT AS field_total,
    row_number() OVER (
        PARTITION BY website_id ORDER BY total DESC, event_name, data_key, data_type)::INT AS rank
FROM (
    SELECT website_id, coalesce(e.event_name, '') AS event_name, data_key, data_type,
        count(*) AS total
    FROM event_data
    JOIN (SELECT DISTINCT website_id, event_id, event_name FROM website_event) e
        USING (website_id, event_id)
    GROUP BY ALL
)
QUALIFY rank <= 500
