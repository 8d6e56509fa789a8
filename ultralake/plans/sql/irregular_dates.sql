WITH texts AS (
    SELECT
        event_dates,
        count(*) AS total_results,
        list_transform(
            [
                event_dates,
                regexp_replace(event_dates, '\.?-\d+', '', 'g'),
                regexp_replace(event_dates, '\.?-[^.]*', '', 'g')
            ],
            lambda t: CASE WHEN regexp_full_match(t, '\d\d\.\d\d\.\d{4}') AND t NOT LIKE '%0000'
                THEN try_strptime(t, '%d.%m.%Y')::DATE
            END
        ) AS readings
    FROM raw_results
    GROUP BY event_dates
)
SELECT event_dates, total_results, readings[2] AS start_date, readings[3] AS loose_start_date
FROM texts
WHERE readings[1] IS NULL
