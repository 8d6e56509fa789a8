SELECT *, count(*) OVER (PARTITION BY event_id) AS key_rows
FROM event_dim
QUALIFY key_rows > 1
ORDER BY event_id
