WITH source AS (
    SELECT * EXCLUDE (event_date) RENAME (event_type AS stored_type, event_distance_km AS stored_km)
    FROM stored_results
),
{{measured}}
SELECT
    stored_type AS event_type,
    count(*) AS total_rows,
    count(*) FILTER (
        (stored_type = 'distance' AND stored_km IS NULL)
        OR (stored_type = 'time' AND stored_km IS NOT NULL)
    ) AS km_faults,
    count(*) FILTER (
        (stored_type = 'distance' AND performance_seconds IS NULL)
        OR (stored_type = 'time' AND performance_km IS NULL)
    ) AS performance_faults,
    count(*) FILTER (coalesce(abs(athlete_average_speed - speed) > 0.0015, true)) AS speed_faults
FROM measured
GROUP BY stored_type
