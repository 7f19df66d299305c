-- Each hour's share of a wholly observed day of its type, from the enclosing query's `observed`.
SELECT website_id, weekend, hour_of_day,
    sum(events) / nullif(sum(sum(events)) OVER (PARTITION BY website_id, weekend), 0) AS share
FROM observed
WHERE whole_day
GROUP BY website_id, weekend, hour_of_day
