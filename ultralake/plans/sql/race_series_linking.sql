WITH RECURSIVE names AS (
    SELECT DISTINCT event_name, replace(lower(event_name), ' ', '') AS spelling
    FROM stored_results
    WHERE event_name IS NOT NULL
),
filings AS (
    SELECT DISTINCT event_name, event_date, athlete_id, athlete_performance FROM stored_results
),
links (one, other) AS (
    SELECT a.event_name, b.event_name FROM names AS a JOIN names AS b USING (spelling)
    UNION
    SELECT a.event_name, b.event_name
    FROM filings AS a
    JOIN filings AS b USING (event_date, athlete_id, athlete_performance)
    GROUP BY ALL
    HAVING count(*) >= 3
),
reached (event_name, member) AS (
    SELECT event_name, event_name FROM names
    UNION
    SELECT event_name, other FROM reached JOIN links ON one = member
)
SELECT event_name, min(member) AS series_name, count(*) AS series_size FROM reached GROUP BY ALL
