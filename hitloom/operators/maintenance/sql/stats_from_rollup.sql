WITH cells AS (
    SELECT *, {'local_date': local_date, 'dimension': dimension, 'value': value} AS cell
    FROM (
        SELECT *, timezone('Europe/Berlin', created_at)::DATE AS local_date,
            unnest(['total', 'browser', 'country']) AS dimension,
            unnest(['', nullif(browser, ''), nullif(country, '')]) AS value
        FROM {{views}}
    )
    WHERE value IS NOT NULL
)
SELECT * FROM {{five_measures}}
