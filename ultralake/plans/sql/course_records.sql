WITH source AS (
    SELECT * EXCLUDE (event_date, event_distance_km, event_type), event_date AS start_date
    FROM stored_results
),
{{measured}},
editions AS (
    SELECT
        event_name, event_distance_length, athlete_gender, start_date AS event_date,
        max(athlete_average_speed) AS record_speed
    FROM measured
    WHERE athlete_gender IN ('M', 'F') AND event_name IS NOT NULL AND start_date IS NOT NULL
        AND athlete_average_speed BETWEEN 0.5 AND 20
        AND abs(athlete_average_speed - speed) <= 0.0015
    GROUP BY ALL
)
SELECT later.*, max(earlier.record_speed) AS previous_record
FROM editions AS later
LEFT JOIN editions AS earlier
    ON earlier.event_name = later.event_name
    AND earlier.event_distance_length = later.event_distance_length
    AND earlier.athlete_gender = later.athlete_gender
    AND earlier.event_date < later.event_date
GROUP BY ALL
HAVING previous_record IS NULL OR later.record_speed > previous_record
