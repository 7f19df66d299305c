WITH named AS (
    SELECT * FROM website_event WHERE event_type = 2 AND event_name <> ''
), chosen AS (
    SELECT website_id, event_name
    FROM named
    GROUP BY website_id, event_name
    QUALIFY row_number() OVER (PARTITION BY website_id ORDER BY count(*) DESC, event_name) <= 50
)
SELECT website_id, event_name, timezone('America/New_York', created_at)::DATE AS local_date,
    count(*) AS occurrences
FROM named JOIN chosen USING (website_id, event_name)
WHERE device = 'mobile'
GROUP BY ALL
