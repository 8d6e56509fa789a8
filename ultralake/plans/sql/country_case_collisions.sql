SELECT upper(athlete_country) AS country_upper, count(DISTINCT athlete_country) AS spellings
FROM stored_results
GROUP BY ALL
HAVING spellings > 1
