year_of_event, event_dates, event_name, event_distance_length, event_number_of_finishers,
athlete_performance, athlete_club, athlete_country, athlete_year_of_birth, athlete_gender,
athlete_age_category, athlete_average_speed, event_distance_km, event_type, event_date,
event_country, event_id, athlete_id, result_id
