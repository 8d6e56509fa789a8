WITH source AS (
    SELECT
        result_id AS old_result_id,
        * EXCLUDE (
            result_id, event_id, athlete_id, event_distance_km, event_type, event_date,
            event_country
        )
    FROM stored_results
),
{{current_rules}}
SELECT
    old_result_id,
    CASE WHEN reason IS NULL THEN result_id END AS new_result_id,
    count(*) AS stored_rows
FROM identified
WHERE new_result_id IS DISTINCT FROM old_result_id
GROUP BY ALL
