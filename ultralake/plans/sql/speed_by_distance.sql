SELECT
    event_distance_length,
    event_distance_km,
    round({{mean_speed}}, 3)::DOUBLE AS avg_speed,
    count(*) AS total_results
FROM stored_results
WHERE event_type = 'distance' AND event_distance_km IS NOT NULL
GROUP BY ALL
HAVING total_results > 1000
ORDER BY event_distance_km
