WITH checked AS (
    SELECT
        result_id,
        event_id,
        athlete_id,
        event_id NOT IN (SELECT event_id FROM event_dim) AS event_missing,
        athlete_id NOT IN (SELECT athlete_id FROM athlete_dim) AS athlete_missing
    FROM result_facts
)
SELECT * FROM checked WHERE event_missing OR athlete_missing
