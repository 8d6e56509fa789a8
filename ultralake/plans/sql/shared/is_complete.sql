year_of_event IS NOT NULL AND event_dates IS NOT NULL AND event_name IS NOT NULL
AND event_number_of_finishers IS NOT NULL AND athlete_country IS NOT NULL AND born IS NOT NULL
AND athlete_gender IS NOT NULL AND athlete_age_category IS NOT NULL
