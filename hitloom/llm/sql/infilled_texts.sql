WITH cut AS (
    SELECT
        doc_id,
        coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units,
        list_transform(
            [1, 9, 17, 25],
            lambda first: ('0x' || substr(sha256(concat('1:', doc_id)), first, 8))::BIGINT
        ) AS draws
    FROM documents
),
drawn AS (
    SELECT
        *,
        len(units) AS n,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        CASE
            WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM cut
),
pieces AS (
    SELECT
        *,
        coalesce(array_to_string(units[1:low], ''), '') AS prefix,
        coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1:n], ''), '') AS suffix
    FROM drawn
)
SELECT
    doc_id,
    n,
    form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE text
    END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM pieces
