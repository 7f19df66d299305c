-- The observed hours with their place in the calendar.
SELECT *, hour_start::DATE AS d, isodow(hour_start)::INT AS weekday, weekday > 5 AS weekend,
    hour(hour_start)::INT AS hour_of_day,
    count(*) OVER (PARTITION BY website_id, hour_start::DATE) = 24 AS whole_day
FROM {{outage_coverage}}
