WITH {{records}},
source AS (
    SELECT NULL::BIGINT AS file_id, * EXCLUDE (delivery_id, landed_at) FROM raw_results
    UNION ALL
    FROM filed_records
),
{{current_rules}},
outcomes AS (
    SELECT
        file_id,
        CASE
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN result_id IN (SELECT result_id FROM valid WHERE file_id IS NULL) THEN 'known'
            WHEN row_number() OVER (PARTITION BY result_id, reason ORDER BY landed_at, file_id) = 1
                THEN 'new'
            ELSE 'repeated'
        END AS outcome
    FROM identified
    JOIN landing_files USING (file_id)
)
SELECT
    file_id, file_name, landed_at,
    count(outcome) AS total_records,
    count(*) FILTER (outcome = 'rejected') AS rejected_records,
    count(*) FILTER (outcome = 'known') AS known_records,
    count(*) FILTER (outcome = 'repeated') AS repeated_records,
    count(*) FILTER (outcome = 'new') AS new_results
FROM landing_files
LEFT JOIN outcomes USING (file_id)
GROUP BY ALL
