WITH source AS (FROM raw_results),
{{earlier_rules}}
SELECT {{cleaned_columns}}, performance_seconds, performance_km, event_hours
FROM identified
WHERE {{is_complete}}
