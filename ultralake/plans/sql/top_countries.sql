SELECT athlete_country, count(*) AS total_results, round({{mean_speed}}, 2)::DOUBLE AS avg_speed
FROM stored_results
GROUP BY ALL
ORDER BY total_results DESC, athlete_country NULLS FIRST
LIMIT 15
