SELECT
    file_id,
    file_name,
    landed_at,
    first_value(file_id) OVER (PARTITION BY csv_text ORDER BY landed_at, file_id) AS first_file_id
FROM landing_files
QUALIFY file_id <> first_file_id
