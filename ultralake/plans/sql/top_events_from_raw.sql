{{cleaned_raw}},
results AS (
    FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY result_id
        ORDER BY year_of_event DESC, athlete_country DESC, athlete_year_of_birth DESC,
            athlete_gender DESC, athlete_age_category DESC, athlete_average_speed DESC
    ) = 1
)
{{top_events}}
