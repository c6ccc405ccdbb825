-- Wrong keys that the next cursor load does not take.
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
SELECT table_name, id,
    CASE
        WHEN source.id IS NULL THEN 'deleted'
        WHEN source.modified IS NULL THEN 'null_cursor'
        WHEN source.modified = actual.modified THEN 'unstamped'
        ELSE 'behind_mark'
    END AS reason,
    source.modified AS source_modified, actual.modified AS stage_modified
FROM source FULL JOIN actual USING (table_name, id)
ANTI JOIN pending USING (table_name, id)
WHERE source.id IS DISTINCT FROM actual.id
    OR source.dict_value IS DISTINCT FROM actual.dict_value
    OR source.dict1_id IS DISTINCT FROM actual.dict1_id
    OR source.dict2_id IS DISTINCT FROM actual.dict2_id
    OR source.comments IS DISTINCT FROM actual.comments
    OR source.created IS DISTINCT FROM actual.created
    OR source.modified IS DISTINCT FROM actual.modified
