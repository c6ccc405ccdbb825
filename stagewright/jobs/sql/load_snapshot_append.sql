-- The size of each committed copy of the dictionary, and of a new one.
WITH dict2_committed AS (
    SELECT staged.*, inserted_at AS loaded_at
    FROM stage_dict2_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
)
SELECT load_id AS loaded_by, count(*) AS row_count FROM dict2_committed GROUP BY load_id
UNION ALL
SELECT 'new', count(*) FROM dict2_data HAVING count(*) > 0
