SELECT event_name, event_date, year_of_event, count(*) AS total_results
FROM stored_results
WHERE event_date IS NOT NULL AND year_of_event IS DISTINCT FROM year(event_date)
GROUP BY ALL
