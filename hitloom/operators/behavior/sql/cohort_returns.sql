-- Retention from the enclosing query's `dated` events; `joins` marks those that form cohorts.
WITH members AS (
    SELECT website_id, session_id, min(local_date) AS cohort_date
    FROM dated
    WHERE joins
    GROUP BY ALL
), sizes AS (
    SELECT website_id, cohort_date, count(*) AS visitors FROM members GROUP BY ALL
)
SELECT website_id, cohort_date, (local_date - cohort_date)::INT AS day_number, visitors,
    count(DISTINCT session_id) AS returned, 100 * returned / visitors AS percentage
FROM dated JOIN members USING (website_id, session_id) JOIN sizes USING (website_id, cohort_date)
WHERE day_number <= 31
GROUP BY website_id, cohort_date, day_number, visitors
