WITH ends AS (
    SELECT *, first(url_path) OVER visit AS entry_path, last(url_path) OVER visit AS exit_path
    FROM {{views}}
    WINDOW visit AS (
        PARTITION BY website_id, session_id, visit_id ORDER BY created_at, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), cells AS (
    SELECT *, unnest([
        {'side': 'entry', 'url_path': entry_path}, {'side': 'exit', 'url_path': exit_path}
    ]) AS cell
    FROM ends
)
SELECT *, row_number() OVER (
    PARTITION BY website_id, side ORDER BY visitors DESC, visits DESC, url_path)::INT AS rank
FROM {{five_measures}}
WHERE url_path <> ''
QUALIFY rank <= 500
