-- Each mark, the keys loaded at it, and the source rows that wait.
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
)
SELECT table_name, mark,
    (SELECT count(DISTINCT id) FROM taken AS t
     WHERE t.table_name = names.table_name AND cursor_at = marks.mark) AS keys_at_mark,
    (SELECT count(*) FROM pending AS p
     WHERE p.table_name = names.table_name AND modified IS DISTINCT FROM p.mark) AS pending_above,
    (SELECT count(*) FROM pending AS p
     WHERE p.table_name = names.table_name AND modified = p.mark) AS pending_ties,
    (SELECT count(*) FROM source AS s
     WHERE s.table_name = names.table_name AND modified IS NULL) AS null_cursor_rows
FROM (VALUES ('dict1_data'), ('table_data')) AS names (table_name)
LEFT JOIN marks USING (table_name)
