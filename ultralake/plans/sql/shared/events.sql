events AS (
    SELECT
        event_id, event_name, event_type, event_distance_length, event_distance_km, event_country,
        event_date, year_of_event,
        (sum(event_number_of_finishers) OVER (PARTITION BY event_id))::BIGINT
            AS event_number_of_finishers,
        count(*) OVER (PARTITION BY event_id) AS total_results
    FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY event_name DESC, event_type DESC, event_distance_length DESC,
            event_distance_km DESC, event_country DESC, event_date DESC, year_of_event DESC
    ) = 1
)
