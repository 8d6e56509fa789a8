SELECT
    f.event_type AS fact_type,
    e.event_type AS dimension_type,
    count(*) AS total_results,
    count(DISTINCT event_id) AS total_events
FROM result_facts AS f
JOIN (SELECT DISTINCT event_id, event_type FROM event_dim) AS e USING (event_id)
WHERE f.event_type <> e.event_type
GROUP BY ALL
