SELECT
    count(*) AS total_results,
    count(DISTINCT event_id) AS unique_event_ids,
    count(DISTINCT event_name) AS unique_event_names,
    count(DISTINCT athlete_id) AS unique_profiles,
    count(DISTINCT athlete_country) AS countries
FROM stored_results
