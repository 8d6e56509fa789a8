WITH {{lines}},
headers AS (
    SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS header
    FROM lines
    WHERE is_header
),
named AS (
    -- DuckDB has no case folding; of the letters that fold unlike they lower, only ß is covered.
    SELECT
        *,
        regexp_replace(
            replace(lower(regexp_replace(header, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), 'ß', 'ss'),
            '/|[\s\pZ]+', '_', 'g'
        ) AS column_name
    FROM headers
)
SELECT
    *,
    column_name IS NOT DISTINCT FROM [
        'year_of_event', 'event_dates', 'event_name', 'event_distance_length',
        'event_number_of_finishers', 'athlete_performance', 'athlete_club', 'athlete_country',
        'athlete_year_of_birth', 'athlete_gender', 'athlete_age_category', 'athlete_average_speed'
    ][position] AS as_expected,
    count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM named
