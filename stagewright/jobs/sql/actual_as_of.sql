-- Each key's newest row among the loads completed by 2024-02-15.
WITH staged AS (
    SELECT 'dict1_data' AS table_name, * RENAME (dict_id AS id) FROM stage_dict1_data
    UNION ALL BY NAME
    SELECT 'dict2_data' AS table_name, * RENAME (dict_id AS id) FROM stage_dict2_data
    UNION ALL BY NAME
    SELECT 'table_data' AS table_name, * FROM stage_table_data
),
committed AS (
    SELECT staged.*, load_mode, inserted_at AS loaded_at
    FROM staged JOIN stage_loads USING (load_id)
    WHERE status = 0
)
SELECT DISTINCT ON (table_name, id)
    table_name, id, dict_value, dict1_id, dict2_id, comments, created, modified, load_id, loaded_at
FROM committed
WHERE loaded_at <= TIMESTAMP '2024-02-15'
ORDER BY table_name, id, loaded_at DESC, load_id DESC
