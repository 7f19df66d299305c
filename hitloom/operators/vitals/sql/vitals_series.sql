SELECT website_id, local_date, samples, p[1] AS p50, p[2] AS p75, p[3] AS p95
FROM (
    SELECT website_id, timezone('America/New_York', created_at)::DATE AS local_date,
        count(*) AS samples, {{exact_percentiles}} AS p
    FROM (SELECT *, lcp AS measured FROM website_event WHERE event_type = 5)
    GROUP BY ALL
)
