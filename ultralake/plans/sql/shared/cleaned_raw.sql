WITH source AS (FROM raw_results),
{{current_rules}}
