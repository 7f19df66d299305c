WITH properties AS {{active_properties}}
SELECT website_id, data_key, value, sum(activity)::BIGINT AS total, row_number() OVER (
    PARTITION BY website_id, data_key ORDER BY sum(activity) DESC, value)::INT AS rank
FROM {{listed_values}}
GROUP BY website_id, data_key, value
QUALIFY rank <= 500
