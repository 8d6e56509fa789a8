WITH {{marts}},
genders AS (
    SELECT
        event_type,
        athlete_gender,
        count(*) AS total_results,
        sum(count(*)) OVER (PARTITION BY event_type) AS whole
    FROM marts
    GROUP BY event_type, athlete_gender
)
SELECT * EXCLUDE (whole), (20000 * total_results + whole) // (2 * whole) / 100 AS percentage
FROM genders
