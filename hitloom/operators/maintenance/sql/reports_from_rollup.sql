WITH ends AS {{entry_exit_pages}}, profiles AS {{visitor_profiles}}
SELECT website_id, side AS report, url_path AS item, '' AS period, measure, value::BIGINT AS value
FROM ends UNPIVOT (value FOR measure IN (rank, pageviews, visitors, visits, bounces, totaltime))
UNION ALL
SELECT website_id, 'weekly', weekday::VARCHAR, hour_of_day::VARCHAR, 'visitors', visitors
FROM {{weekly_traffic}}
UNION ALL
SELECT website_id, 'events', event_name, local_date::VARCHAR, 'occurrences', occurrences
FROM {{event_series}}
UNION ALL
SELECT website_id, 'visitors', session_id, '', measure, value
FROM profiles UNPIVOT (value FOR measure IN (visits, views, events, totaltime))
