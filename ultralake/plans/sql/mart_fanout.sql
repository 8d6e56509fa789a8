WITH {{marts}},
counts AS (
    SELECT
        scope,
        (SELECT count(*) FROM result_facts WHERE scope IN ('all', event_type)) AS fact_rows,
        (SELECT count(*) FROM marts WHERE scope IN ('all', event_type)) AS mart_rows
    FROM unnest(['distance', 'time', 'all']) AS scopes (scope)
)
SELECT *, fact_rows = mart_rows AS passed FROM counts
