SELECT
    athlete_country,
    upper(regexp_replace(athlete_country, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS country_normalized,
    count(*) AS total_results
FROM raw_results
WHERE athlete_country IS NOT NULL
GROUP BY athlete_country
QUALIFY count(*) OVER (PARTITION BY country_normalized) > 1
