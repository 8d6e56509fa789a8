SELECT
    athlete_age_category,
    athlete_gender,
    count(*) AS race_count,
    round({{mean_speed}}, 3)::DOUBLE AS avg_speed
FROM stored_results
WHERE athlete_gender IN ('M', 'F') AND athlete_age_category IS NOT NULL
GROUP BY ALL
ORDER BY athlete_age_category
