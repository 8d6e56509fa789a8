SELECT DISTINCT athlete_average_speed, athlete_performance, event_distance_length
FROM raw_results
WHERE NOT regexp_full_match(athlete_average_speed, '\d+\.?\d*')
