WITH cells AS (
    SELECT *, {'event_name': event_name} AS cell
    FROM website_event
    WHERE event_type = 2 AND event_name <> ''
)
SELECT * RENAME (pageviews AS occurrences), row_number() OVER (
    PARTITION BY website_id ORDER BY visitors DESC, visits DESC, event_name)::INT AS rank
FROM {{five_measures}}
QUALIFY rank <= 500
