WITH dimensions AS (
    SELECT 'athlete' AS design, athlete_id AS id
    FROM stored_results
    GROUP BY id, athlete_country, athlete_year_of_birth, athlete_gender, athlete_age_category
    UNION ALL
    SELECT 'athlete_with_club', athlete_id
    FROM stored_results
    GROUP BY athlete_id, athlete_country, athlete_year_of_birth, athlete_gender,
        athlete_age_category, athlete_club
    UNION ALL
    SELECT 'event', event_id FROM stored_results GROUP BY event_id, event_name, event_date
    UNION ALL
    SELECT 'event_with_class', event_id
    FROM stored_results
    GROUP BY event_id, event_name, event_date, event_type, event_distance_length,
        event_distance_km, event_country, year_of_event, event_number_of_finishers
),
matches AS (
    SELECT design FROM dimensions JOIN stored_results ON id = athlete_id AND design LIKE 'athlete%'
    UNION ALL
    SELECT design FROM dimensions JOIN stored_results ON id = event_id AND design LIKE 'event%'
)
SELECT
    design,
    count(id) AS dimension_rows,
    count(DISTINCT id) AS distinct_keys,
    (SELECT count(*) FROM stored_results) AS result_rows,
    (SELECT count(*) FROM matches WHERE matches.design = designs.design) AS matched_rows
FROM unnest(['athlete', 'athlete_with_club', 'event', 'event_with_class']) AS designs (design)
LEFT JOIN dimensions USING (design)
GROUP BY design
