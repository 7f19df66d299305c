WITH matches AS (
    SELECT *, 1 AS step FROM website_event WHERE url_path = '/'
    UNION ALL SELECT *, 2 FROM website_event WHERE url_path = '/plans'
    UNION ALL SELECT *, 3 FROM website_event WHERE url_path = '/join'
    UNION ALL SELECT *, 4 FROM website_event WHERE event_name = 'account_created'
)
SELECT *, lag(visitors, 1, 0) OVER (PARTITION BY website_id ORDER BY step) AS previous,
    if(step = 1, 0, previous - visitors) AS dropped,
    dropped / nullif(previous, 0) AS dropoff
FROM {{funnel_counts}}
