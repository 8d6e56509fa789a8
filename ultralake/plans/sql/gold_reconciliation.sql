WITH athletes AS (
    SELECT DISTINCT
        athlete_id, athlete_country, athlete_year_of_birth, athlete_gender, athlete_age_category
    FROM stored_results
),
facts AS (FROM stored_results WHERE event_date IS NOT NULL),
marts AS (FROM facts JOIN athletes USING (athlete_id) WHERE event_type IN ('distance', 'time')),
kinds (kind) AS (VALUES ('distance'), ('time')),
checks (check_name, expected, actual) AS (
    SELECT 'event_grain', count(DISTINCT event_id), count(DISTINCT event_id) FROM stored_results
    UNION ALL
    SELECT 'athlete_grain', count(DISTINCT athlete_id), count(*) FROM athletes
    UNION ALL
    SELECT 'fact_parity', count(*), count(event_date) FROM stored_results
    UNION ALL
    SELECT 'mart_coverage', count(*), (SELECT count(*) FROM marts) FROM facts
    UNION ALL
    SELECT
        kind || '_fanout',
        (SELECT count(*) FROM facts WHERE event_type = kind),
        (SELECT count(*) FROM marts WHERE event_type = kind)
    FROM kinds
    UNION ALL
    SELECT
        kind || '_vs_silver',
        (SELECT count(*) FROM stored_results WHERE event_type = kind),
        (SELECT count(*) FROM marts WHERE event_type = kind)
    FROM kinds
)
SELECT *, expected = actual AS passed FROM checks
