WITH counted AS (SELECT * FROM {{compared_events}} WHERE event_type = 2)
SELECT website_id, period, count(event_id) AS events,
    count(DISTINCT session_id) AS visitors,
    count(DISTINCT visit_id) AS visits,
    count(DISTINCT nullif(event_name, '')) AS event_names
FROM (SELECT DISTINCT website_id, unnest(['current', 'previous']) AS period FROM counted)
LEFT JOIN counted USING (website_id, period)
GROUP BY ALL
