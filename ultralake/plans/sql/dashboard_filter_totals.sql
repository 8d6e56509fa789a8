SELECT
    grouping(year_of_event) = 1 AS all_years,
    grouping(event_type) = 1 AS all_types,
    grouping(athlete_gender) = 1 AS all_genders,
    year_of_event,
    event_type,
    athlete_gender,
    count(*) AS total_results,
    count(DISTINCT event_name) AS unique_events,
    count(DISTINCT athlete_id) AS unique_profiles,
    count(DISTINCT athlete_country) AS countries,
    avg(athlete_average_speed) AS avg_speed
FROM stored_results
GROUP BY CUBE (year_of_event, event_type, athlete_gender)
HAVING total_results > 0
