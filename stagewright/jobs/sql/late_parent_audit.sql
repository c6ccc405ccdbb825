-- Parents first staged after a fact version that names them, or never.
WITH fact_committed AS (
    SELECT staged.*, inserted_at AS loaded_at
    FROM stage_table_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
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
    SELECT 'dict1_id' AS parent_column, dict1_id AS parent_id, id, loaded_at FROM fact_committed
    UNION ALL
    SELECT 'dict2_id', dict2_id, id, loaded_at FROM fact_committed
),
entries AS (
    SELECT 'dict1_id' AS parent_column, dict_id AS parent_id, loaded_at FROM dict1_committed
    UNION ALL
    SELECT 'dict2_id', dict_id, loaded_at FROM dict2_committed
),
arrivals AS (
    SELECT parent_column, parent_id, min(loaded_at) AS first_staged FROM entries GROUP BY ALL
)
SELECT parent_column, parent_id, min(loaded_at) AS first_needed, first_staged,
    (epoch_us(first_staged) - epoch_us(first_needed)) // 1000000 AS wait_seconds,
    count(DISTINCT id) FILTER (first_staged IS NULL OR loaded_at < first_staged) AS early_facts
FROM links LEFT JOIN arrivals USING (parent_column, parent_id)
GROUP BY parent_column, parent_id, first_staged
HAVING first_staged IS NULL OR first_staged > first_needed
