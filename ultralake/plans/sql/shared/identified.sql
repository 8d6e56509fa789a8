identified AS (
    SELECT
        * REPLACE (
            name AS event_name,
            country AS athlete_country,
            born AS athlete_year_of_birth,
            category AS athlete_age_category,
            speed AS athlete_average_speed
        ),
        trim(regexp_extract(name, '\(([^)]+)\)\s*$', 1), ' ') AS event_country,
        sha256(concat_ws('||', name, event_date)) AS event_id,
        sha256(concat_ws('||', country, born, athlete_gender, category)) AS athlete_id,
        sha256(concat_ws('||', event_id, athlete_id, event_date, athlete_performance)) AS result_id
    FROM judged
)
