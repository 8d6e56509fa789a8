WITH {{records}},
source AS (FROM records),
{{current_rules}},
{{events}},
event_dim AS (FROM events),
athlete_dim AS (
    SELECT DISTINCT
        athlete_id, athlete_country, athlete_year_of_birth, athlete_gender, athlete_age_category
    FROM cleaned
),
result_facts AS (
    SELECT result_id, event_id, athlete_id, event_type, athlete_performance, athlete_average_speed
    FROM cleaned
),
{{marts}}
SELECT * EXCLUDE (athlete_id) FROM marts
