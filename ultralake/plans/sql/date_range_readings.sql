SELECT event_dates, event_date, count(*) AS total_results
FROM stored_results
WHERE event_dates LIKE '%-%'
GROUP BY ALL
