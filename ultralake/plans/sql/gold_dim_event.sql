WITH cleaned AS (FROM stored_results),
{{events}}
SELECT * EXCLUDE (total_results) FROM events
