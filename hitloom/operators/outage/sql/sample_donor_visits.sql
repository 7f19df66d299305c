WITH visits AS (
    SELECT website_id, visit_id, count(*) AS size, hour(min(created_at)) // 3 AS band,
        isodow(min(created_at)) > 5 OR min(created_at)::DATE = '2026-04-02' AS day_off
    FROM {{real_history}}
    GROUP BY ALL
), hours AS (
    SELECT *, weekday > 5 OR hour_start::DATE = '2026-04-02' AS day_off
    FROM {{lost_hours}}
    WHERE target_events > 0
), candidates AS (
    SELECT *, md5(concat_ws('|', 'slot', hour_start::DATE, hour_of_day, visit_id)) AS digest
    FROM hours JOIN visits USING (website_id, day_off)
    QUALIFY rank() OVER (
        PARTITION BY website_id, hour_start ORDER BY abs(band - hour_of_day // 3), band) = 1
)
SELECT website_id, hour_start, visit_id, size, row_number() OVER drawn::INT AS slot,
    least(size, target_events - sum(size) OVER drawn + size)::BIGINT AS keep_events
FROM candidates
WINDOW drawn AS (
    PARTITION BY website_id, hour_start
    ORDER BY pow(('0x' || digest[:8])::BIGINT % 2147483648 / 2147483647, 1 / pow(size, 0.05)) DESC,
        visit_id)
QUALIFY keep_events > 0
