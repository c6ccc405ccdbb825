-- Keys that are null or repeated within a load or among the update requests.
WITH keyed AS (
    SELECT 'stage_dict1_data' AS table_name, load_id AS batch_name, dict_id AS id,
        count(*) AS row_count, count(DISTINCT staged) AS variant_count
    FROM stage_dict1_data AS staged GROUP BY load_id, dict_id
    UNION ALL
    SELECT 'stage_dict2_data' AS table_name, load_id AS batch_name, dict_id AS id,
        count(*) AS row_count, count(DISTINCT staged) AS variant_count
    FROM stage_dict2_data AS staged GROUP BY load_id, dict_id
    UNION ALL
    SELECT 'stage_table_data' AS table_name, load_id AS batch_name, id,
        count(*) AS row_count, count(DISTINCT staged) AS variant_count
    FROM stage_table_data AS staged GROUP BY load_id, id
    UNION ALL
    SELECT 'table_data_changes', 'updates', id, count(*), count(DISTINCT request)
    FROM table_data_changes AS request WHERE op = 'update' GROUP BY id
)
SELECT table_name, batch_name, coalesce(CAST(id AS VARCHAR), 'null') AS key_value,
    row_count, variant_count
FROM keyed
WHERE id IS NULL OR row_count > 1
