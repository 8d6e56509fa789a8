SELECT event_id, athlete_id, athlete_performance, count(*) AS copies
FROM stored_results
GROUP BY ALL
HAVING copies > 1
