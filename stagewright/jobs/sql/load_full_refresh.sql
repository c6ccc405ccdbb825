-- Sizes and marks after only the facts were reloaded.
WITH staged AS (
    SELECT 'dict1_data' AS table_name, * RENAME (dict_id AS id) FROM stage_dict1_data
    UNION ALL BY NAME
    SELECT 'dict2_data' AS table_name, * RENAME (dict_id AS id) FROM stage_dict2_data
),
committed AS (
    SELECT staged.*, load_mode, inserted_at AS loaded_at
    FROM staged JOIN stage_loads USING (load_id)
    WHERE status = 0
)
SELECT 'dict1_data' AS table_name, count(*) AS row_count,
    max(modified) FILTER (load_mode = 'incremental') AS mark
FROM committed WHERE committed.table_name = 'dict1_data'
UNION ALL
SELECT 'dict2_data', count(*), NULL FROM committed WHERE table_name = 'dict2_data'
UNION ALL
SELECT 'table_data', count(*), NULL FROM table_data
