WITH shapes AS (
    SELECT 'raw_results' AS table_name, *, (SELECT count(*) FROM raw_results) AS total_rows
    FROM (DESCRIBE raw_results)
    JOIN (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM raw_results)
        ON COLUMNS(*) INTO NAME column_name VALUE filled
    ) USING (column_name)
    UNION ALL
    SELECT 'stored_results', *, (SELECT count(*) FROM stored_results)
    FROM (DESCRIBE stored_results)
    JOIN (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM stored_results)
        ON COLUMNS(*) INTO NAME column_name VALUE filled
    ) USING (column_name)
)
SELECT
    table_name,
    column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        ELSE lower(split_part(column_type, ' ', 1))
    END AS data_type,
    total_rows,
    total_rows - filled AS null_rows
FROM shapes
