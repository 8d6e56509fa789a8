{{cleaned_raw}}
SELECT
    make_timestamp(epoch_us(landed_at))::DATE AS landing_day,
    count(*) AS total_rows,
    count(reason) AS rejected_rows,
    count(*) FILTER (make_timestamp(epoch_us(landed_at))::DATE - event_date > 30) AS late_rows
FROM judged
GROUP BY 1
