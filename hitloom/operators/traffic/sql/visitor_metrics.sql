WITH cells AS (
    SELECT *, {
        'dimension': dimension,
        'value': if(dimension = 'language', lower(left(value, 2)), value),
        'country': if(dimension IN ('region', 'city'), place_country, '')
    } AS cell
    FROM (SELECT *, coalesce(country, '') AS place_country FROM {{views}})
    UNPIVOT (value FOR dimension IN (
        browser, os, device, screen, language, country, region, city, distinct_id))
)
SELECT *, row_number() OVER (
    PARTITION BY website_id, dimension
    ORDER BY visitors DESC, visits DESC, value, country)::INT AS rank
FROM {{five_measures}}
WHERE value <> ''
QUALIFY rank <= 500
