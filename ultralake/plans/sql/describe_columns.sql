WITH numbers AS (
    UNPIVOT (
        SELECT COLUMNS(['year_of_event', 'event_number_of_finishers', 'athlete_year_of_birth'])
            ::DOUBLE
        FROM raw_results
    ) ON COLUMNS(*) INTO NAME column_name VALUE number
),
texts AS (
    UNPIVOT (
        SELECT * EXCLUDE (
            delivery_id, landed_at, year_of_event, event_number_of_finishers, athlete_year_of_birth
        )
        FROM raw_results
    ) ON COLUMNS(*) INTO NAME column_name VALUE text
),
cells AS (
    SELECT *, CASE WHEN isfinite(number) THEN number END AS finite
    FROM (FROM numbers UNION ALL BY NAME FROM texts)
)
SELECT
    column_name,
    count(number) + count(text) AS non_null,
    avg(finite) AS mean,
    stddev_samp(finite) AS stddev,
    min(finite) AS min_number,
    max(finite) AS max_number,
    min(text) AS min_text,
    max(text) AS max_text
FROM (DESCRIBE SELECT * EXCLUDE (delivery_id, landed_at) FROM raw_results)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
