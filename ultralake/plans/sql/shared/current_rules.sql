{{measured}},
judged AS (
    SELECT
        *,
        trim(replace(event_name, '"', ''), ' ') AS name,
        upper(athlete_country) AS country,
        regexp_replace(athlete_age_category, '^W', 'F') AS category,
        CASE
            WHEN athlete_performance IS NULL THEN 'missing_performance'
            WHEN regexp_matches(athlete_performance, '^\d+d\s') THEN 'multiday_performance'
            WHEN regexp_matches(event_distance_length, '\d[dD]$') THEN 'day_event'
            WHEN speed IS NULL THEN 'no_speed'
            WHEN speed NOT BETWEEN 0.5 AND 20 THEN 'implausible_speed'
            WHEN coalesce(country, 'XXX') = 'XXX' THEN 'unknown_country'
            WHEN (category LIKE 'F%' AND athlete_gender = 'M')
                OR (category LIKE 'M%' AND athlete_gender = 'F') THEN 'gender_conflict'
            WHEN event_date IS NULL THEN 'bad_date'
        END AS reason
    FROM measured
),
{{identified}},
valid AS (FROM identified WHERE reason IS NULL),
cleaned AS (
    SELECT {{cleaned_columns}}
    FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY result_id
        ORDER BY year_of_event DESC, event_dates DESC, event_name DESC, event_distance_length DESC,
            event_number_of_finishers DESC, athlete_club DESC, athlete_country DESC,
            athlete_year_of_birth DESC, athlete_gender DESC, athlete_age_category DESC
    ) = 1
)
