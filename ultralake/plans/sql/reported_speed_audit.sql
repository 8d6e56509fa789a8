WITH source AS (FROM raw_results),
{{measured}}
SELECT
    CASE
        WHEN event_hours IS NOT NULL THEN 'h'
        WHEN event_distance_km IS NOT NULL THEN right(event_distance_length, 2)
        ELSE 'other'
    END AS unit,
    CASE
        WHEN speed IS NULL THEN 'not_computable'
        WHEN athlete_average_speed IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(athlete_average_speed, '\d+\.?\d*') THEN 'malformed'
        WHEN abs(TRY_CAST(athlete_average_speed AS DOUBLE) - speed) < 0.0105 THEN 'agrees'
        ELSE 'differs'
    END AS verdict,
    count(*) AS total_results
FROM measured
GROUP BY ALL
