WITH results AS (FROM stored_results)
{{top_events}}
