WITH source AS (FROM raw_results),
{{earlier_rules}}
SELECT {{cleaned_columns}}
FROM identified
WHERE event_date IS NOT NULL
