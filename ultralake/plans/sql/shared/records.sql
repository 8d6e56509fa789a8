{{lines}},
numbered_records AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(fields[1], '^[+-]?\d+$') AS INTEGER) AS year,
        TRY_CAST(regexp_extract(fields[5], '^[+-]?\d+$') AS INTEGER) AS finishers,
        TRY_CAST(regexp_extract(fields[9], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
            AS birth_year
    FROM lines
    WHERE NOT is_header
),
filed_records AS (
    SELECT
        file_id,
        year AS year_of_event,
        nullif(fields[2], '') AS event_dates,
        nullif(fields[3], '') AS event_name,
        nullif(fields[4], '') AS event_distance_length,
        finishers AS event_number_of_finishers,
        nullif(fields[6], '') AS athlete_performance,
        nullif(fields[7], '') AS athlete_club,
        nullif(fields[8], '') AS athlete_country,
        birth_year AS athlete_year_of_birth,
        nullif(fields[10], '') AS athlete_gender,
        nullif(fields[11], '') AS athlete_age_category,
        nullif(fields[12], '') AS athlete_average_speed
    FROM numbered_records
),
records AS (SELECT * EXCLUDE (file_id) FROM filed_records)
