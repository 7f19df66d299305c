WITH found AS (
    SELECT DISTINCT website_id, event_id, session_id, created_at, event_type, event_name, url_path
    FROM website_event
    WHERE (event_type = 1 AND url_path ILIKE '%or%') OR (event_type = 2 AND event_name ILIKE '%or%')
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY website_id) AS matches, row_number() OVER (
        PARTITION BY website_id ORDER BY created_at DESC, event_id DESC)::INT AS rank
    FROM found
), described AS (
    SELECT website_id, event_id, list_sort(list(DISTINCT data_key)) AS names
    FROM event_data
    GROUP BY ALL
)
SELECT * EXCLUDE (matches, names), (rank - 1) // 20 + 1 AS page,
    names IS NOT NULL AS has_data, coalesce(names, []) AS property_keys,
    least(matches, 10000) AS total, matches >= 10000 AS is_capped
FROM ranked LEFT JOIN described USING (website_id, event_id)
WHERE rank <= 60
