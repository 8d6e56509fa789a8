WITH {{marts}}
SELECT * EXCLUDE (athlete_id) FROM marts
