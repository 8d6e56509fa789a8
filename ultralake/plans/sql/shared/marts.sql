marts AS (
    SELECT
        f.event_type, f.athlete_id, result_id, athlete_performance, athlete_average_speed,
        event_name, event_distance_length, event_distance_km, event_country, event_date,
        year_of_event, athlete_country, athlete_gender, athlete_age_category, athlete_year_of_birth
    FROM result_facts AS f
    LEFT JOIN event_dim USING (event_id)
    LEFT JOIN athlete_dim USING (athlete_id)
    WHERE f.event_type IN ('distance', 'time')
)
