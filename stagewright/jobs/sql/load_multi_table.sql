-- Rows written and rows committed under a different policy for each table.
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
batch AS (
    SELECT id FROM pending WHERE table_name = 'table_data'
)
SELECT 'dict1_data' AS table_name, 'replace' AS policy, count(*) AS rows_written,
    count(*) AS rows_after
FROM dict1_data
UNION ALL
SELECT 'dict2_data', 'append', count(*),
    count(*) + (SELECT count(*) FROM committed WHERE table_name = 'dict2_data')
FROM dict2_data
UNION ALL
SELECT 'table_data', 'merge', count(*), count(*) + (
    SELECT count(*) FROM committed ANTI JOIN batch USING (id) WHERE table_name = 'table_data'
)
FROM batch
