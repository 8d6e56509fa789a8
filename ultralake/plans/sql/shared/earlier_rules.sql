{{measured}},
judged AS (
    SELECT
        *,
        replace(event_name, '"', '') AS name,
        athlete_country AS country,
        athlete_age_category AS category
    FROM measured
    WHERE speed BETWEEN 0.5 AND 25
),
{{identified}}
