SELECT result_id, event_id, athlete_id, event_type, athlete_performance, athlete_average_speed
FROM stored_results
WHERE event_date IS NOT NULL
