SELECT DISTINCT
    athlete_id, athlete_country, athlete_year_of_birth, athlete_gender, athlete_age_category
FROM stored_results
