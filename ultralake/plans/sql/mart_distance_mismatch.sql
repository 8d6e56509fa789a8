WITH runs AS (
    SELECT
        event_id,
        athlete_average_speed AS speed,
        regexp_extract_all(athlete_performance, '\d+')::DOUBLE[] AS clock
    FROM result_facts
    WHERE event_type = 'distance'
        AND speed IS NOT NULL
        AND regexp_full_match(athlete_performance, '\d+:\d\d:\d\d\s*h')
)
SELECT
    event_id,
    shown_km,
    count(*) AS checked_results,
    count(*) FILTER (
        shown_km IS NULL
        OR abs(shown_km - speed * ((clock[1] * 3600 + clock[2] * 60 + clock[3]) / 3600)) > 0.25
    ) AS mismatched_results
FROM runs
JOIN (SELECT DISTINCT event_id, event_distance_km AS shown_km FROM event_dim) USING (event_id)
GROUP BY event_id, shown_km
HAVING mismatched_results > 0
