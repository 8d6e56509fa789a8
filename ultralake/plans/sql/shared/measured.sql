measured AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(athlete_performance, '\d+:\d\d:\d\d\s*h')
            THEN split_part(athlete_performance, ':', 1)::DOUBLE * 3600
                + split_part(athlete_performance, ':', 2)::DOUBLE * 60
                + left(split_part(athlete_performance, ':', 3), 2)::DOUBLE
        END AS performance_seconds,
        TRY_CAST(regexp_extract(athlete_performance, '^(\d+\.?\d*)\s*km$', 1) AS DOUBLE)
            AS performance_km,
        TRY_CAST(regexp_extract(event_distance_length, '^(\d+)h$', 1) AS DOUBLE) AS event_hours,
        coalesce(
            TRY_CAST(regexp_extract(event_distance_length, '^(\d+\.?\d*)\s*km$', 1) AS DOUBLE),
            TRY_CAST(regexp_extract(event_distance_length, '^(\d+\.?\d*)mi$', 1) AS DOUBLE)
                * 1.60934::DOUBLE
        ) AS event_distance_km,
        CASE
            WHEN regexp_full_match(event_distance_length, '\d+\.?\d*\s*(km|mi)') THEN 'distance'
            WHEN regexp_full_match(event_distance_length, '\d+h') THEN 'time'
        END AS event_type,
        coalesce(
            performance_km / nullif(event_hours, 0),
            event_distance_km / (nullif(performance_seconds, 0) / 3600)
        ) AS quotient,
        coalesce(round(TRY_CAST(quotient::VARCHAR AS DECIMAL(38, 24)), 3)::DOUBLE, quotient)
            AS speed,
        regexp_replace(event_dates, '\.?-\d+', '', 'g') AS first_day,
        CASE WHEN regexp_full_match(first_day, '\d\d\.\d\d\.\d{4}') AND first_day NOT LIKE '%0000'
            THEN try_strptime(first_day, '%d.%m.%Y')::DATE
        END AS event_date,
        CASE WHEN trunc(athlete_year_of_birth) BETWEEN 1900 AND 2010
            THEN trunc(athlete_year_of_birth)::INTEGER
        END AS born
    FROM source
)
