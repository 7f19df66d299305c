SELECT website_id, session_id, first_at, last_at, visits, views, events, totaltime,
    coalesce(
        COLUMNS('^(distinct_id|hostname|browser|os|device|screen|language|country|region|city)$'), ''
    )
FROM {{visitor_profiles}}
