-- Each fact version with its parents' text as of its load.
WITH fact_committed AS (
    SELECT staged.*, inserted_at AS loaded_at
    FROM stage_table_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
),
dict1_versions AS (
    SELECT dict_id, inserted_at, last(dict_value ORDER BY load_id) AS dict1_value
    FROM stage_dict1_data JOIN stage_loads USING (load_id)
    WHERE status = 0
    GROUP BY dict_id, inserted_at
),
dict2_versions AS (
    SELECT dict_id, inserted_at, last(dict_value ORDER BY load_id) AS dict2_value
    FROM stage_dict2_data JOIN stage_loads USING (load_id)
    WHERE status = 0
    GROUP BY dict_id, inserted_at
)
SELECT DISTINCT id, load_id, loaded_at, dict1_id, dict1_value, dict2_id, dict2_value
FROM fact_committed
ASOF LEFT JOIN dict1_versions AS one ON one.dict_id = dict1_id AND loaded_at >= one.inserted_at
ASOF LEFT JOIN dict2_versions AS two ON two.dict_id = dict2_id AND loaded_at >= two.inserted_at
