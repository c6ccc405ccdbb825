-- The rows past each cursor, and all of dict2_data. The stamp differs in each run and is left out.
WITH source AS (
    SELECT 'dict1_data' AS table_name, * RENAME (dict_id AS id) FROM dict1_data
    UNION ALL BY NAME
    SELECT 'dict2_data' AS table_name, * RENAME (dict_id AS id) FROM dict2_data
    UNION ALL BY NAME
    SELECT 'table_data' AS table_name, * FROM table_data
),
staged AS (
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
taken AS (
    SELECT table_name, id, modified AS cursor_at
    FROM committed WHERE load_mode = 'incremental'
),
marks AS (
    SELECT table_name, max(cursor_at) AS mark FROM taken GROUP BY table_name
),
pending AS (
    SELECT *
    FROM (SELECT *, modified AS cursor_at FROM source)
    LEFT JOIN marks USING (table_name)
    ANTI JOIN taken USING (table_name, id, cursor_at)
    WHERE cursor_at >= coalesce(mark, cursor_at)
),
added AS (
    SELECT * FROM pending
    UNION ALL BY NAME
    SELECT * FROM source WHERE table_name = 'dict2_data'
)
SELECT table_name, id, dict_value, dict1_id, dict2_id, comments, created, modified, 0 AS load_status
FROM added
