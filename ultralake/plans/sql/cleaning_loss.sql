{{cleaned_raw}}
SELECT
    count(*) AS bronze_rows,
    count(DISTINCT result_id) FILTER (reason IS NULL) AS silver_rows,
    bronze_rows - silver_rows AS dropped_rows,
    count(reason) AS rejected_rows,
    dropped_rows - rejected_rows AS duplicate_rows,
    (2000 * dropped_rows + bronze_rows) // nullif(2 * bronze_rows, 0) / 10 AS dropped_percent
FROM identified
