-- The actual facts with the actual text of both parents.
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
)
SELECT fact_actual.* EXCLUDE (load_id, loaded_at),
    dict1_actual.dict_value AS dict1_value, dict2_actual.dict_value AS dict2_value
FROM fact_actual
LEFT JOIN dict1_actual ON dict1_actual.dict_id = dict1_id
LEFT JOIN dict2_actual ON dict2_actual.dict_id = dict2_id
