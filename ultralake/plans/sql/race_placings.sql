WITH entries AS (
    SELECT DISTINCT
        result_id, event_id, event_distance_length, event_type, athlete_gender, athlete_performance,
        regexp_extract_all(athlete_performance, '\d+\.?\d*')::DOUBLE[] AS amounts
    FROM stored_results
    WHERE (event_type = 'distance' AND regexp_full_match(athlete_performance, '\d+:\d\d:\d\d\s*h'))
        OR (event_type = 'time' AND regexp_full_match(athlete_performance, '\d+\.?\d*\s*km'))
),
scored AS (
    SELECT
        * EXCLUDE (amounts),
        coalesce(amounts[1] * 3600 + amounts[2] * 60 + amounts[3], -amounts[1]) AS score
    FROM entries
)
SELECT
    * EXCLUDE (score),
    rank() OVER (PARTITION BY event_id, event_distance_length, event_type ORDER BY score)
        AS overall_place,
    CASE WHEN athlete_gender IS NOT NULL THEN rank() OVER (
        PARTITION BY event_id, event_distance_length, event_type, athlete_gender ORDER BY score
    ) END AS gender_place,
    count(*) OVER (PARTITION BY event_id, event_distance_length, event_type) AS field_size
FROM scored
