-- Links of actual facts to parents that no completed load staged.
WITH fact_actual AS (
    SELECT DISTINCT ON (id) staged.*, inserted_at AS loaded_at
    FROM stage_table_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
    ORDER BY id, inserted_at DESC, load_id DESC
),
dict1_committed AS (
    SELECT staged.*, inserted_at AS loaded_at
    FROM stage_dict1_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
),
dict2_committed AS (
    SELECT staged.*, inserted_at AS loaded_at
    FROM stage_dict2_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
),
links AS (
    SELECT 'dict1_id' AS parent_column, dict1_id AS parent_id, id, load_id FROM fact_actual
    UNION ALL
    SELECT 'dict2_id', dict2_id, id, load_id FROM fact_actual
),
staged_parents AS (
    SELECT 'dict1_id' AS parent_column, dict_id AS parent_id FROM dict1_committed
    UNION ALL
    SELECT 'dict2_id', dict_id FROM dict2_committed
),
source_parents AS (
    SELECT 'dict1_id' AS parent_column, dict_id AS parent_id FROM dict1_data
    UNION ALL
    SELECT 'dict2_id', dict_id FROM dict2_data
)
SELECT id, parent_column, parent_id, load_id, source_parents.parent_id IS NOT NULL AS in_source
FROM links
ANTI JOIN staged_parents USING (parent_column, parent_id)
LEFT JOIN source_parents USING (parent_column, parent_id)
