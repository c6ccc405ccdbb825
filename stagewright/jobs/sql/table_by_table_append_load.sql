-- Committed rows before and after full appends of which that of dict2_data fails.
WITH sizes AS (
    SELECT 'dict1_data' AS table_name, true AS succeeded, count(*) AS rows_before,
        (SELECT count(*) FROM dict1_data) AS added
    FROM stage_dict1_data JOIN stage_loads USING (load_id) WHERE status = 0
    UNION ALL BY NAME
    SELECT 'dict2_data' AS table_name, false AS succeeded, count(*) AS rows_before,
        0 AS added
    FROM stage_dict2_data JOIN stage_loads USING (load_id) WHERE status = 0
    UNION ALL BY NAME
    SELECT 'table_data' AS table_name, true AS succeeded, count(*) AS rows_before,
        (SELECT count(*) FROM table_data) AS added
    FROM stage_table_data JOIN stage_loads USING (load_id) WHERE status = 0
)
SELECT table_name, succeeded, rows_before, rows_before + added AS rows_after,
    added AS keys_refreshed
FROM sizes
