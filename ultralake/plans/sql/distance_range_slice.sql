WITH {{marts}}
SELECT
    year_of_event,
    count(*) AS total_results,
    count(DISTINCT event_name) AS unique_events,
    count(DISTINCT athlete_country) AS countries,
    avg(athlete_average_speed) AS avg_speed
FROM marts
WHERE event_type = 'distance' AND event_distance_km BETWEEN 45 AND 100
GROUP BY ALL
