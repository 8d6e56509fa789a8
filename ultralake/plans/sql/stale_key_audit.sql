SELECT
    result_id,
    event_id,
    athlete_id,
    event_id <> sha256(concat_ws('||', event_name, event_date)) AS event_id_stale,
    athlete_id <> sha256(concat_ws(
        '||', athlete_country, athlete_year_of_birth, athlete_gender, athlete_age_category
    )) AS athlete_id_stale,
    result_id <> sha256(concat_ws('||', event_id, athlete_id, event_date, athlete_performance))
        AS result_id_stale
FROM stored_results
WHERE event_id_stale OR athlete_id_stale OR result_id_stale
