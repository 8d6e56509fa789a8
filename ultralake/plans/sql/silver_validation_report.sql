WITH checks AS (
    SELECT
        count(*) FILTER (athlete_country = 'XXX') AS unknown_country,
        count(*) FILTER (regexp_matches(event_distance_length, '\d[dD]$')) AS day_labels,
        count(*) FILTER (event_distance_length LIKE '%/%') AS stage_labels,
        count(*) FILTER (regexp_matches(athlete_performance, '^\d+d\s')) AS multiday_performances,
        count(*) - count(event_date) AS null_dates,
        count(*) FILTER (coalesce(athlete_average_speed, 0) <= 0) AS bad_speeds,
        count(*) FILTER (coalesce(event_type, '') NOT IN ('distance', 'time')) AS other_types,
        (
            SELECT count(*)
            FROM (
                SELECT 1
                FROM stored_results
                GROUP BY event_id, athlete_id, athlete_performance
                HAVING count(*) > 1
            )
        ) AS duplicate_groups
    FROM stored_results
),
figures AS (
    SELECT
        count(*) AS total_rows,
        count(*) FILTER (event_type = 'distance') AS distance_rows,
        count(*) FILTER (event_type = 'time') AS time_rows,
        min(athlete_year_of_birth)::BIGINT AS min_birth_year,
        max(athlete_year_of_birth)::BIGINT AS max_birth_year,
        count(DISTINCT [event_name]) AS event_names,
        count(DISTINCT event_id) AS event_ids,
        count(DISTINCT athlete_id) AS athlete_ids,
        count(DISTINCT result_id) AS result_ids
    FROM stored_results
)
SELECT metric, value, value = 0 AS passed FROM checks UNPIVOT (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT metric, value, NULL FROM figures UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
