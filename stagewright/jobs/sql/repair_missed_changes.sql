-- The source rows that are not actual rows of the stage.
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
actual AS (
    SELECT DISTINCT ON (table_name, id) *
    FROM committed
    ORDER BY table_name, id, loaded_at DESC, load_id DESC
)
SELECT table_name, id, dict_value, dict1_id, dict2_id, comments, created, modified FROM source
EXCEPT
SELECT table_name, id, dict_value, dict1_id, dict2_id, comments, created, modified FROM actual
