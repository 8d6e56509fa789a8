WITH {{lines}}
SELECT
    file_id,
    file_name,
    landed_at,
    strlen(csv_text) AS size_bytes,
    (SELECT count(*) FROM lines WHERE lines.file_id = f.file_id AND NOT is_header) AS record_count
FROM landing_files AS f
