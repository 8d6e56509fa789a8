WITH ids AS (
    SELECT 'event_dim' AS dimension, event_id AS id FROM event_dim
    UNION ALL
    SELECT 'athlete_dim', athlete_id FROM athlete_dim
)
SELECT
    dimension,
    count(id) AS total_rows,
    count(DISTINCT id) AS distinct_keys,
    total_rows = distinct_keys AS passed
FROM unnest(['event_dim', 'athlete_dim']) AS dimensions (dimension)
LEFT JOIN ids USING (dimension)
GROUP BY dimension
