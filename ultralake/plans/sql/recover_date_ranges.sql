WITH source AS (
    SELECT * REPLACE (
        CASE
            WHEN regexp_full_match(event_dates, '\d\d\.\d\d\.\d{4}-\d\d\.\d\d\.\d{4}')
                THEN event_dates[1:10]
            WHEN {{is_cross_month}} THEN event_dates[1:6] || printf(
                '%04d',
                event_dates[14:17]::INTEGER - (
                    event_dates[4:5] || event_dates[1:2] > event_dates[11:12] || event_dates[8:9]
                )::INTEGER
            )
        END AS event_dates
    )
    FROM raw_results
),
{{current_rules}}
SELECT result_id, event_id, athlete_id, event_name, event_date, event_type, athlete_performance
FROM cleaned
