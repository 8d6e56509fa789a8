WITH crossing AS (FROM raw_results WHERE {{is_cross_month}})
SELECT 'year' AS breakdown, right(event_dates, 4) AS item, count(*) AS total_results
FROM crossing
GROUP BY 2
UNION ALL
SELECT 'start_month', event_dates[4:5], count(*) FROM crossing GROUP BY 2
UNION ALL (
    SELECT 'label', event_distance_length, count(*)
    FROM crossing
    GROUP BY 2
    ORDER BY 3 DESC, 2 NULLS FIRST
    LIMIT 20
)
