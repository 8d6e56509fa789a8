charted (panel, item, detail, speed) AS (
    SELECT 'year', year_of_event::VARCHAR, NULL::VARCHAR, athlete_average_speed FROM shown
    UNION ALL
    SELECT 'country', athlete_country, NULL, athlete_average_speed FROM shown
    UNION ALL
    SELECT 'type', event_type, NULL, athlete_average_speed FROM shown
    UNION ALL
    SELECT 'event', event_name, event_type, athlete_average_speed FROM shown
    UNION ALL
    SELECT 'gender', athlete_gender, NULL, athlete_average_speed
    FROM shown
    WHERE athlete_gender IN ('M', 'F')
    UNION ALL
    SELECT 'age', athlete_age_category, athlete_gender, athlete_average_speed
    FROM shown
    WHERE athlete_gender IN ('M', 'F') AND athlete_age_category IS NOT NULL
),
headline AS (
    SELECT
        count(*) AS results,
        count(DISTINCT event_name) AS events,
        count(DISTINCT athlete_id) AS profiles,
        count(DISTINCT athlete_country) AS countries
    FROM shown
)
SELECT panel, item, detail, count(*) AS total, avg(speed) AS avg_speed
FROM charted
GROUP BY panel, item, detail
QUALIFY row_number() OVER (
    PARTITION BY panel ORDER BY total DESC, item NULLS FIRST, detail NULLS FIRST
) <= CASE panel WHEN 'country' THEN 15 WHEN 'event' THEN 10 ELSE 'infinity'::DOUBLE END
UNION ALL
SELECT 'kpi', item, NULL, total, NULL FROM headline UNPIVOT (total FOR item IN (COLUMNS(*)))
