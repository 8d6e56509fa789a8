{{cleaned_raw}},
broken AS (
    SELECT list_distinct([
        CASE WHEN speed IS NULL THEN 'no_speed' END,
        CASE WHEN speed NOT BETWEEN 0.5 AND 20 THEN 'implausible_speed' END,
        CASE WHEN coalesce(country, 'XXX') = 'XXX' THEN 'unknown_country' END,
        CASE WHEN (category LIKE 'F%' AND athlete_gender = 'M')
            OR (category LIKE 'M%' AND athlete_gender = 'F') THEN 'gender_conflict' END,
        CASE WHEN event_date IS NULL THEN 'bad_date' END
    ]) AS rules
    FROM judged
)
SELECT
    rule,
    (SELECT count(*) FROM broken WHERE list_contains(rules, rule)) AS failing_rows,
    (SELECT count(*) FROM broken WHERE rules = [rule]) AS sole_cause_rows
FROM unnest(
    ['no_speed', 'implausible_speed', 'unknown_country', 'gender_conflict', 'bad_date']
) AS listed (rule)
