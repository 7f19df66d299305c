SELECT DISTINCT hit_id, CASE
    WHEN coalesce(type, '') NOT IN ('event', 'identify', 'performance') THEN 'bad_type'
    WHEN list_count([website, link, pixel]) <> 1 OR NOT regexp_full_match(
        coalesce(website, link, pixel), '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
        THEN 'bad_source'
    WHEN list_has_any([name[1], tag[1]], ['=', '+', '-', '@', chr(9), chr(13)]) THEN 'formula'
    WHEN least(lcp, inp, fcp, ttfb, cls) < 0 OR greatest(lcp, inp, fcp, ttfb) > 60000 OR cls > 100
        THEN 'bad_vital'
    WHEN len([u FOR u IN [url, referrer]
        IF regexp_matches(u, '(?i)^https?://([^/?#]* [^/?#]*)?([/?#]|$)')]) > 0 THEN 'bad_url'
    WHEN data IS NOT NULL AND json_type(TRY_CAST(data AS JSON)) IS DISTINCT FROM 'OBJECT'
        THEN 'bad_data'
    -- DuckDB also accepts NaN and Infinity, which are not JSON.
    WHEN regexp_matches(regexp_replace(data, '"([^"\\]|\\.)*"', '', 'g'), '(?i)nan|inf')
        THEN 'bad_data'
    END AS reject_reason
FROM (SELECT hit_id, type, payload.* FROM raw_hit)
