WITH {{records}}
SELECT * FROM records
