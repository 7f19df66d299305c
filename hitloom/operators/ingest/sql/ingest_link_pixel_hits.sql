WITH requests AS (
    SELECT DISTINCT request_id, received_at, route, {{request_agent}} AS agent,
        if(route[2] = 'q', 'link', 'pixel') AS kind, split_part(route[4:], '?', 1) AS slug
    FROM collect_request
    WHERE route[:3] IN ('/q/', '/p/')
), marked AS (
    SELECT *,
        (SELECT min(source_id) FROM traffic_source
            WHERE kind = r.kind AND slug = r.slug AND deleted_at IS NULL) AS source_id,
        EXISTS (FROM match_rule WHERE kind = 'bot' AND contains(lower(agent), lower(pattern)))
            AS bot
    FROM requests r
)
SELECT request_id, kind, slug, source_id,
    CASE WHEN source_id IS NULL THEN 'not_found' WHEN bot THEN 'bot' ELSE 'stored' END AS outcome,
    if(outcome = 'stored', if(kind = 'link', 3, 4), NULL) AS event_type,
    if(outcome = 'stored', left(route[length(slug) + 5:], 500), NULL) AS url_query,
    if(outcome = 'stored', received_at, NULL) AS created_at
FROM marked
