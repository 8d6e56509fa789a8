WITH source AS (
    SELECT
        *,
        make_timestamp(epoch_us(landed_at))::DATE AS day,
        CASE WHEN year(day) < 2020 THEN 1 WHEN year(day) < 2022 THEN 2 ELSE 3 END AS arrival
    FROM raw_results
),
{{current_rules}}
SELECT
    run,
    count(arrival) AS raw_rows,
    count(DISTINCT result_id) FILTER (reason IS NULL) AS silver_rows,
    count(event_date) FILTER (speed BETWEEN 0.5 AND 25) AS lenient_rows,
    silver_rows AS participation_results,
    count(DISTINCT (year(event_date), event_type, event_name))
        FILTER (reason IS NULL AND event_name IS NOT NULL) AS participation_events,
    count(DISTINCT day) AS landing_days,
    raw_rows AS monitored_rows,
    count(reason) AS rejected_rows,
    count(*) FILTER (day - event_date > 30) AS late_rows
FROM (VALUES (1), (2), (3), (4)) AS runs (run)
LEFT JOIN identified ON arrival <= run
GROUP BY run
