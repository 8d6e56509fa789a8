WITH cleaned AS (FROM stored_results),
{{events}}
SELECT * FROM events
