WITH source AS (FROM raw_results),
{{measured}}
SELECT
    delivery_id, event_distance_length, athlete_performance, performance_seconds, performance_km,
    event_hours, event_distance_km, event_type, speed AS athlete_average_speed
FROM measured
