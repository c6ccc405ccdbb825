-- Every stamped source row, and whether the stage had its key and stamp before.
WITH source AS (
    SELECT 'dict1_data' AS table_name, * RENAME (dict_id AS id) FROM dict1_data
    UNION ALL BY NAME
    SELECT 'table_data' AS table_name, * FROM table_data
),
staged AS (
    SELECT 'dict1_data' AS table_name, * RENAME (dict_id AS id) FROM stage_dict1_data
    UNION ALL BY NAME
    SELECT 'table_data' AS table_name, * FROM stage_table_data
),
committed AS (
    SELECT staged.*, load_mode, inserted_at AS loaded_at
    FROM staged JOIN stage_loads USING (load_id)
    WHERE status = 0
),
known AS (
    SELECT DISTINCT table_name, id, modified, true AS found FROM committed
)
SELECT table_name, id, dict_value, dict1_id, dict2_id, comments, created, modified,
    1 AS run_no, found IS NOT NULL AS staged_before
FROM source LEFT JOIN known USING (table_name, id, modified)
WHERE modified IS NOT NULL
