-- Keys on which the source and the actual rows disagree.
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
compared AS (
    SELECT table_name, id, load_id,
        CASE WHEN actual.id IS NULL THEN 'missing' WHEN source.id IS NULL THEN 'extra' END
            AS absence,
        concat_ws(',',
            if(source.dict_value IS DISTINCT FROM actual.dict_value, 'dict_value', NULL),
            if(source.dict1_id IS DISTINCT FROM actual.dict1_id, 'dict1_id', NULL),
            if(source.dict2_id IS DISTINCT FROM actual.dict2_id, 'dict2_id', NULL),
            if(source.comments IS DISTINCT FROM actual.comments, 'comments', NULL),
            if(source.created IS DISTINCT FROM actual.created, 'created', NULL),
            if(source.modified IS DISTINCT FROM actual.modified, 'modified', NULL)) AS differences
    FROM source FULL JOIN actual USING (table_name, id)
)
SELECT table_name, id, coalesce(absence, 'different') AS finding,
    if(absence IS NULL, differences, NULL) AS differing_columns, load_id
FROM compared
WHERE absence IS NOT NULL OR differences <> ''
