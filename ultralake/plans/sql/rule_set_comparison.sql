{{cleaned_raw}}
SELECT
    year_of_event,
    count(*) AS raw_rows,
    count(*) FILTER (speed BETWEEN 0.5 AND 25 AND event_date IS NOT NULL) AS lenient_rows,
    count(*) FILTER (speed BETWEEN 0.5 AND 25 AND {{is_complete}}) AS complete_rows,
    count(*) FILTER (reason IS NULL) AS valid_rows,
    count(DISTINCT result_id) FILTER (reason IS NULL) AS distinct_results
FROM identified
GROUP BY year_of_event
