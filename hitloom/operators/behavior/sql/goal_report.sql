SELECT website_id, goal[1] AS goal_type, goal[2] AS goal_value,
    count(DISTINCT session_id) FILTER (goal[3]) AS converted,
    count(DISTINCT session_id) AS total,
    100 * converted / total AS percentage
FROM (
    SELECT *, unnest([
        ('path', '/join', event_type = 1 AND url_path = '/join'),
        ('path', '/store/*', event_type = 1 AND starts_with(url_path, '/store/')),
        ('path', '*plans*', event_type = 1 AND contains(url_path, 'plans')),
        ('event', 'order_paid', event_type = 2 AND event_name = 'order_paid'),
        ('event', '*_created', event_type = 2 AND ends_with(event_name, '_created'))
    ]) AS goal
    FROM website_event
)
GROUP BY website_id, goal_type, goal_value
