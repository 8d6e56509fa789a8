SELECT
    event_name,
    event_country,
    event_type,
    count(*) AS total_finishers,
    count(DISTINCT year_of_event) AS years_held,
    round({{mean_speed}}, 2)::DOUBLE AS avg_speed
FROM results
GROUP BY ALL
ORDER BY total_finishers DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 10
