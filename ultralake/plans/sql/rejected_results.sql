{{cleaned_raw}}
SELECT
    delivery_id, landed_at, year_of_event, event_dates, event_name, event_distance_length,
    event_number_of_finishers, athlete_performance, athlete_club, athlete_country,
    athlete_year_of_birth, athlete_gender, athlete_age_category, athlete_average_speed, reason
FROM judged
WHERE reason IS NOT NULL
