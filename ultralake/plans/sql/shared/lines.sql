split_files AS (
    SELECT file_id, regexp_split_to_array(csv_text, '\r?\n') AS parts FROM landing_files
),
all_lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER AS line_number
    FROM split_files
),
lines AS (
    SELECT
        *,
        line_number = min(line_number) OVER (PARTITION BY file_id) AS is_header,
        list_transform(
            regexp_extract_all(line || ',', '("(?:\\"|[^"])*"|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END
        ) AS fields
    FROM all_lines
    WHERE regexp_matches(line, '[^ \t]')
)
