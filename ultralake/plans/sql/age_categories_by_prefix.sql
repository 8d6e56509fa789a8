SELECT DISTINCT athlete_age_category, lower(athlete_age_category[1]) AS prefix
FROM raw_results
WHERE regexp_matches(athlete_age_category, '^[wWmM]')
