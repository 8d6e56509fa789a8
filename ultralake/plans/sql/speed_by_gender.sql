SELECT
    athlete_gender,
    count(*) AS total_results,
    round({{mean_speed}}, 3)::DOUBLE AS avg_speed,
    round(min(athlete_average_speed), 3) AS min_speed,
    round(max(athlete_average_speed), 3) AS max_speed
FROM stored_results
WHERE athlete_gender IN ('M', 'F')
GROUP BY ALL
