SELECT
    count(*) AS bronze_rows,
    (SELECT count(*) FROM stored_results WHERE {{is_cross_month}}) AS stored_rows,
    count(*) FILTER (
        NOT regexp_matches(event_distance_length, '/|\d[dD]$')
        AND athlete_country <> 'XXX'
        AND NOT regexp_matches(athlete_performance, '^\d+d\s')
    ) AS net_rows
FROM raw_results
WHERE {{is_cross_month}}
