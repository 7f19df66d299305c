WITH cells AS (
    SELECT *, unnest([
        {'dimension': 'path', 'value': url_path},
        {'dimension': 'fullPath', 'value': url_path || if(url_query <> '', '?' || url_query, '')},
        {'dimension': 'title', 'value': page_title},
        {'dimension': 'query', 'value': url_query},
        {'dimension': 'referrer', 'value': external_referrer},
        {'dimension': 'hostname', 'value': hostname},
        {'dimension': 'tag', 'value': tag}
    ]) AS cell
    FROM {{views}}
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY website_id, dimension ORDER BY visitors DESC, visits DESC, value)::INT AS rank
    FROM {{five_measures}}
    WHERE value <> ''
)
SELECT *, 100 * visitors / sum(visitors) OVER (PARTITION BY website_id, dimension) AS share
FROM ranked
WHERE rank <= 500
