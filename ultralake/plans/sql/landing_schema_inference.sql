WITH {{lines}},
cells AS (
    SELECT unnest(fields) AS field, generate_subscripts(fields, 1) AS place
    FROM lines
    WHERE NOT is_header
)
SELECT
    position::INTEGER AS position,
    CASE
        WHEN count(field) = 0 THEN 'string'
        WHEN count(TRY_CAST(regexp_extract(field, '^[+-]?\d+$') AS INTEGER)) = count(*) THEN 'int'
        WHEN count(TRY_CAST(regexp_extract(field, '^[+-]?\d+$') AS BIGINT)) = count(*) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(field) AS filled
FROM range(1, 13) AS positions (position)
LEFT JOIN cells ON place = position AND field <> ''
GROUP BY position
