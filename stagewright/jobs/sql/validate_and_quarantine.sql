-- The first constraint that each request breaks.
WITH requests AS (
    SELECT *, count(*) AS deliveries FROM table_data_changes GROUP BY ALL
),
checked AS (
    SELECT change_id, deliveries, CASE
        WHEN op NOT IN ('insert', 'update') THEN 'bad_op'
        WHEN op = 'update' AND id IS NULL THEN 'null_key'
        WHEN dict1_id IS NULL OR dict2_id IS NULL OR comments IS NULL THEN 'null_value'
        WHEN op = 'update' AND id NOT IN (SELECT id FROM table_data) THEN 'unknown_key'
        WHEN dict1_id NOT IN (SELECT dict_id FROM dict1_data)
            OR dict2_id NOT IN (SELECT dict_id FROM dict2_data) THEN 'missing_parent'
        ELSE 'ok'
    END AS verdict
    FROM requests
)
SELECT change_id, verdict, if(verdict = 'ok', 'clean', 'quarantine') AS stored_in, deliveries
FROM checked
