SELECT
    round(athlete_average_speed::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS speed_bucket,
    count(*) AS count
FROM stored_results
WHERE athlete_average_speed IS NOT NULL
GROUP BY ALL
ORDER BY speed_bucket
