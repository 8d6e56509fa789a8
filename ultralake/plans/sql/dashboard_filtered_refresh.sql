WITH {{marts}},
shown AS (
    FROM marts
    WHERE year_of_event IN (1977, 2022)
        AND (event_type = 'time' OR event_distance_km BETWEEN 45 AND 100)
),
{{panels}}
