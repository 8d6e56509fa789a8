SELECT
    event_id,
    event_distance_length,
    count(DISTINCT result_id) AS listed_results,
    max(event_number_of_finishers) AS declared_finishers,
    declared_finishers - listed_results AS missing_results,
    count(*) OVER (PARTITION BY event_id) AS event_classes,
    (sum(declared_finishers) OVER (PARTITION BY event_id))::BIGINT AS event_finishers
FROM stored_results
GROUP BY event_id, event_distance_length
