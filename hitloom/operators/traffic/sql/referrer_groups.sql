WITH cells AS (
    SELECT *, {'family': coalesce((
        SELECT arg_min(label, rule_id) FROM match_rule
        WHERE kind = 'referrer_group' AND label IS NOT NULL
            AND contains(lower(external_referrer), lower(pattern))
    ), 'Other')} AS cell
    FROM {{views}}
    WHERE external_referrer IS NOT NULL
)
SELECT * FROM {{five_measures}}
