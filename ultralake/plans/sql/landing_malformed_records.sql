WITH {{records}}
SELECT
    file_id,
    line_number,
    len(fields)::INTEGER AS field_count,
    CASE
        WHEN len(fields) < 12 THEN 'too_few_fields'
        WHEN len(fields) > 12 THEN 'too_many_fields'
        WHEN (fields[1] <> '' AND year IS NULL)
            OR (fields[5] <> '' AND finishers IS NULL)
            OR (fields[9] <> '' AND birth_year IS NULL) THEN 'bad_number'
    END AS reason,
    line
FROM numbered_records
WHERE reason IS NOT NULL
