WITH hits AS (
    SELECT DISTINCT hit_id, payload.*,
        coalesce(nullif(payload.userAgent, ''), {{request_agent}}) AS agent
    FROM raw_hit
), matched AS (
    SELECT hit_id, bool_or(kind = 'bot') AS is_bot,
        first(label ORDER BY rule_id) FILTER (kind = 'browser') AS browser,
        first(label ORDER BY rule_id) FILTER (kind = 'os') AS os,
        first(label ORDER BY rule_id) FILTER (kind = 'device') AS device
    FROM hits JOIN match_rule ON contains(lower(agent), lower(pattern))
    GROUP BY ALL
)
SELECT hit_id, coalesce(is_bot, false) AS is_bot,
    left(coalesce(h.browser, m.browser), 20) AS browser,
    left(coalesce(h.os, m.os), 20) AS os,
    left(coalesce(h.device, m.device, if(
        regexp_full_match(split_part(screen, 'x', 1), '[0-9]+')
            AND TRY_CAST(split_part(screen, 'x', 1) AS DOUBLE) <= 1920, 'laptop', 'desktop')), 20)
        AS device
FROM hits h LEFT JOIN matched m USING (hit_id)
