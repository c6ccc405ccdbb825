-- The actual rows after an upsert by cursor, with type-2 history of dict2_data.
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
),
due AS (
    SELECT max(inserted_at) + INTERVAL 1 DAY FROM stage_loads
),
merged AS (
    SELECT *, 'new' AS loaded_by FROM pending
    UNION ALL BY NAME
    SELECT *, load_id AS loaded_by
    FROM actual ANTI JOIN pending USING (table_name, id)
    WHERE table_name <> 'dict2_data'
    UNION ALL BY NAME
    SELECT actual.*, load_id AS loaded_by, loaded_at AS valid_from,
        if(source.id IS NULL, (FROM due), NULL) AS valid_to
    FROM actual LEFT JOIN source USING (table_name, id, dict_value)
    WHERE table_name = 'dict2_data'
    UNION ALL BY NAME
    SELECT *, 'new' AS loaded_by, (FROM due) AS valid_from
    FROM source ANTI JOIN actual USING (table_name, id, dict_value)
    WHERE table_name = 'dict2_data'
)
SELECT table_name, id, dict_value, dict1_id, dict2_id, comments, created, modified,
    valid_from, valid_to, loaded_by
FROM merged
