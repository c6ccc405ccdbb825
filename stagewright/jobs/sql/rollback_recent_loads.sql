-- What the keys of the two newest completed loads fall back to without them.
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
),
actual AS (
    SELECT DISTINCT ON (table_name, id) *
    FROM committed
    ORDER BY table_name, id, loaded_at DESC, load_id DESC
),
withdrawn AS (
    SELECT load_id FROM stage_loads WHERE status = 0 ORDER BY inserted_at DESC, load_id DESC LIMIT 2
),
affected AS (
    SELECT table_name, id, load_id AS withdrawn_load_id
    FROM actual SEMI JOIN withdrawn USING (load_id)
),
restored AS (
    SELECT DISTINCT ON (table_name, id) *
    FROM committed ANTI JOIN withdrawn USING (load_id)
    ORDER BY table_name, id, loaded_at DESC, load_id DESC
)
SELECT table_name, id, dict_value, dict1_id, dict2_id, comments, created, modified,
    withdrawn_load_id, load_id AS restored_load_id
FROM affected LEFT JOIN restored USING (table_name, id)
