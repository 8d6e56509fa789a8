WITH {{marts}}
SELECT date_trunc('month', event_date)::DATE AS month, count(DISTINCT event_name) AS event_count
FROM marts
WHERE event_type = 'distance' AND event_date >= DATE '1990-01-01'
GROUP BY ALL
ORDER BY month
