SELECT event_id, count(DISTINCT event_type) AS type_count
FROM stored_results
GROUP BY ALL
HAVING type_count > 1
