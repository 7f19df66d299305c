-- Each live source's current and previous period.
WITH current AS (
    SELECT source_id AS website_id,
        greatest(TIMESTAMPTZ '2026-03-23 00:00:00+00', reset_at) AS since,
        TIMESTAMPTZ '2026-04-05 23:59:59.999+00' AS till,
        to_minutes(trunc((epoch_us(till) - epoch_us(since)) / 60000000)::BIGINT) AS length
    FROM traffic_source
    WHERE deleted_at IS NULL
)
SELECT website_id, 'current' AS period, since, till FROM current
UNION ALL
SELECT website_id, 'previous', since - length, till - length FROM current
