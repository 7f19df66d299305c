WITH dated AS (
    SELECT *, timezone('America/New_York', created_at)::DATE AS local_date,
        utm_source <> '' AS joins
    FROM website_event
)
SELECT * FROM {{cohort_returns}}
