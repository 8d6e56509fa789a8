SELECT event_id, event_name, event_date, event_type, event_distance_length
FROM stored_results
QUALIFY count(DISTINCT event_type) OVER (PARTITION BY event_id) > 1
ORDER BY event_id
