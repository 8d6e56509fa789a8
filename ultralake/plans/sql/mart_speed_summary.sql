WITH {{marts}}
SELECT
    title AS event_type,
    min(athlete_average_speed) AS minimum_speed,
    max(athlete_average_speed) AS maximum_speed,
    avg(athlete_average_speed) AS average_speed
FROM unnest(['Distance', 'Time']) AS titles (title)
LEFT JOIN marts ON marts.event_type = lower(title)
GROUP BY title
