avg(athlete_average_speed)::DECIMAL(38, 10)
