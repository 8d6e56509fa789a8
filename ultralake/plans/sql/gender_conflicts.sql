SELECT athlete_age_category, athlete_gender, count(*) AS cnt
FROM stored_results
WHERE (athlete_age_category LIKE 'F%' AND athlete_gender = 'M')
    OR (athlete_age_category LIKE 'M%' AND athlete_gender = 'F')
GROUP BY ALL
ORDER BY cnt DESC
