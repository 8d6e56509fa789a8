{{cleaned_raw}}
SELECT * FROM cleaned
