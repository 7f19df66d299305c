WITH dated AS (
    SELECT *, timezone('Europe/Berlin', created_at)::DATE AS local_date, true AS joins
    FROM website_event
)
SELECT * FROM {{cohort_returns}}
