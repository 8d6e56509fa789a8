WITH {{marts}}
SELECT
    event_type,
    athlete_country,
    count(*) AS total_results,
    count(DISTINCT event_name) AS unique_events,
    avg(athlete_average_speed) AS avg_speed
FROM marts
WHERE year_of_event IN (1977, 2022)
GROUP BY ALL
