-- The events that a repair inserts, without the ids and visitors that it is free to choose.
WITH originals AS (
    SELECT *, row_number() OVER visit AS n, first(created_at) OVER visit AS first_at
    FROM {{real_history}}
    WINDOW visit AS (PARTITION BY website_id, visit_id ORDER BY created_at, event_id)
), slots AS (
    SELECT *, md5(concat_ws('|', 'start', hour_start::DATE, hour_of_day, slot)) AS digest,
        floor(('0x' || digest[:8])::BIGINT % 2147483648 / 2147483647
            * greatest(60, lost_seconds - 300)) AS delay
    FROM {{sample_donor_visits}} JOIN {{lost_hours}} USING (website_id, hour_start)
    WHERE website_id NOT IN (SELECT website_id FROM website_event WHERE tag = 'imputed')
), moved AS (
    SELECT *, lost_from + to_seconds(delay)
        + to_microseconds(epoch_us(created_at) - epoch_us(first_at)) AS moved_to
    FROM slots JOIN originals USING (website_id, visit_id)
    WHERE n <= keep_events
)
SELECT website_id, hour_start, slot, event_id AS source_event_id, moved_to AS created_at,
    event_type, event_name, url_path, referrer_domain, 'imputed' AS tag
FROM moved
WHERE moved_to > gap_start AND moved_to < gap_end
