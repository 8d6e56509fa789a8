WITH whole AS (
    SELECT
        count(*) AS rows,
        (SELECT count(*) FROM (SELECT DISTINCT event_name FROM raw_results)) AS event_names,
        count(*) FILTER (athlete_country = 'XXX') AS unknown_country,
        count(*) FILTER (event_distance_length LIKE '%/%') AS stage_races
    FROM raw_results
)
SELECT 'table' AS section, * FROM (UNPIVOT whole ON COLUMNS(*) INTO NAME item VALUE total)
UNION ALL (
    SELECT 'label', event_distance_length, count(*)
    FROM raw_results
    GROUP BY 2
    ORDER BY 3 DESC, 2 NULLS FIRST
    LIMIT 20
)
UNION ALL
SELECT 'gender', athlete_gender, count(*) FROM raw_results GROUP BY 2
UNION ALL
SELECT 'category', athlete_age_category, count(*)
FROM raw_results
WHERE athlete_age_category IS NOT NULL
GROUP BY 2
UNION ALL
SELECT 'country', athlete_country, count(*)
FROM raw_results
WHERE athlete_country IS NOT NULL
GROUP BY 2
