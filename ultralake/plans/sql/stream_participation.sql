{{cleaned_raw}}
SELECT
    year(event_date)::INTEGER AS start_year,
    event_type,
    count(DISTINCT result_id) AS total_results,
    count(DISTINCT event_name) AS unique_events
FROM valid
GROUP BY ALL
