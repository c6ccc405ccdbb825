-- The facts not yet taken from 72 hours below the mark on.
WITH source AS (
    SELECT 'table_data' AS table_name, * FROM table_data
),
staged AS (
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
    WHERE cursor_at >= coalesce(mark - INTERVAL 72 HOUR, cursor_at)
)
SELECT id, dict1_id, dict2_id, comments, created, modified,
    coalesce(modified < mark, false) AS is_late
FROM pending
