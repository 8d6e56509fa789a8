regexp_full_match(event_dates, '\d\d\.\d\d\.-\d\d\.\d\d\.\d{4}')
