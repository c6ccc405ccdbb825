-- The actual facts per dictionary entry.
WITH fact_actual AS (
    SELECT DISTINCT ON (id) staged.*, inserted_at AS loaded_at
    FROM stage_table_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
    ORDER BY id, inserted_at DESC, load_id DESC
),
dict1_actual AS (
    SELECT DISTINCT ON (dict_id) staged.*, inserted_at AS loaded_at
    FROM stage_dict1_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
    ORDER BY dict_id, inserted_at DESC, load_id DESC
),
dict2_actual AS (
    SELECT DISTINCT ON (dict_id) staged.*, inserted_at AS loaded_at
    FROM stage_dict2_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
    ORDER BY dict_id, inserted_at DESC, load_id DESC
),
links AS (
    SELECT 'dict1_id' AS parent_column, dict1_id AS parent_id, id, created, modified
    FROM fact_actual
    UNION ALL
    SELECT 'dict2_id', dict2_id, id, created, modified FROM fact_actual
),
entries AS (
    SELECT 'dict1_id' AS parent_column, dict_id AS parent_id, dict_value FROM dict1_actual
    UNION ALL
    SELECT 'dict2_id', dict_id, dict_value FROM dict2_actual
)
SELECT parent_column, parent_id, dict_value, count(id) AS fact_count,
    count(modified) AS modified_count, max(coalesce(modified, created)) AS last_change,
    count(id) / (SELECT greatest(count(*), 1) FROM fact_actual) AS fact_share
FROM (SELECT * FROM entries FULL JOIN links USING (parent_column, parent_id))
GROUP BY parent_column, parent_id, dict_value
