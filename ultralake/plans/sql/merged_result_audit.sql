{{cleaned_raw}}
SELECT
    result_id,
    event_id,
    athlete_id,
    count(*) AS copies,
    count(DISTINCT delivery_id) AS deliveries,
    count(DISTINCT athlete_club) AS clubs,
    count(DISTINCT event_distance_length) AS labels
FROM valid
GROUP BY ALL
HAVING copies > 1
