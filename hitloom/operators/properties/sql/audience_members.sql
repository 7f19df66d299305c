-- Each visitor with the audiences that their current properties put them in.
WITH tests AS (
    SELECT website_id, session_id, list(data_key) FILTER (CASE data_key
        WHEN 'seats' THEN data_type = 2 AND number_value > 2
        WHEN 'tier' THEN data_type = 1 AND string_value <> 'basic'
        WHEN 'topics' THEN data_type = 5
            AND list_contains(json_extract_string(TRY_CAST(string_value AS JSON), '$[*]'), 'eco')
        WHEN 'verified' THEN data_type = 3 AND string_value = 'true'
        WHEN 'joined_on' THEN data_type = 4
            AND timezone('America/New_York', date_value)::DATE < '2025-01-01'
        END) AS held
    FROM {{upsert_session_properties}}
    GROUP BY ALL
), filters (filter_name, needed) AS (
    VALUES ('big_teams', ['seats', 'tier']), ('eco_verified', ['topics', 'verified']),
        ('veterans', ['joined_on'])
)
SELECT website_id, session_id, filter_name FROM tests JOIN filters ON list_has_all(held, needed)
