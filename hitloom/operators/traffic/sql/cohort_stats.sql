WITH members AS (
    SELECT * FROM website_event
    WHERE created_at BETWEEN '2026-03-01 00:00:00+00' AND '2026-03-15 23:59:59.999+00'
        AND url_path = '/join'
        AND (device = 'mobile' OR country IS DISTINCT FROM 'US')
), cells AS (
    SELECT *, {'month_start': date_trunc('month', timezone('UTC', created_at))::DATE} AS cell
    FROM {{views}} SEMI JOIN members USING (website_id, session_id)
)
SELECT * FROM {{five_measures}}
