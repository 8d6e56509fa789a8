WITH {{records}},
source AS (
    SELECT 1 AS arrival, * EXCLUDE (delivery_id, landed_at) FROM raw_results
    UNION ALL
    SELECT 2, * FROM records
),
{{current_rules}}
SELECT
    run,
    count(arrival) AS bronze_rows,
    count(DISTINCT result_id) FILTER (reason IS NULL) AS silver_rows,
    silver_rows - lag(silver_rows, 1, 0) OVER (ORDER BY run) AS silver_added,
    count(DISTINCT event_id) FILTER (reason IS NULL) AS dim_event_rows,
    count(DISTINCT athlete_id) FILTER (reason IS NULL) AS athlete_ids,
    silver_rows AS fact_rows,
    count(DISTINCT result_id) FILTER (reason IS NULL AND event_type = 'distance')
        AS distance_results,
    count(DISTINCT result_id) FILTER (reason IS NULL AND event_type = 'time') AS time_results
FROM (VALUES (1), (2), (3)) AS runs (run)
LEFT JOIN identified ON arrival <= run
GROUP BY run
