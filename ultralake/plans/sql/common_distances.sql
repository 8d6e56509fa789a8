WITH most_run AS (
    SELECT event_distance_length, event_distance_km, count(*) AS total_results
    FROM stored_results
    WHERE event_type = 'distance' AND event_distance_km IS NOT NULL
    GROUP BY ALL
    ORDER BY total_results DESC, event_distance_km, event_distance_length NULLS FIRST
    LIMIT 15
)
SELECT * FROM most_run
ORDER BY event_distance_km
