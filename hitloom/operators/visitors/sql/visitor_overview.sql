WITH counted AS (SELECT * FROM {{compared_events}} WHERE event_type <> 5)
SELECT website_id, period,
    count(*) FILTER (event_type = 1) AS pageviews,
    count(*) FILTER (event_type = 2) AS events,
    count(DISTINCT session_id) AS visitors,
    count(DISTINCT visit_id) AS visits,
    count(DISTINCT nullif(country, '')) AS countries
FROM (SELECT DISTINCT website_id, unnest(['current', 'previous']) AS period FROM counted)
LEFT JOIN counted USING (website_id, period)
GROUP BY ALL
