SELECT event_type, count(*) AS total_results, count(DISTINCT event_name) AS unique_events
FROM stored_results
GROUP BY ALL
