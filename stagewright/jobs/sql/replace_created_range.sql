-- The actual facts, with those created in February 2024 taken anew from the source.
WITH fact_actual AS (
    SELECT DISTINCT ON (id) staged.*, inserted_at AS loaded_at
    FROM stage_table_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
    ORDER BY id, inserted_at DESC, load_id DESC
),
batch AS (
    SELECT * FROM table_data
    WHERE created >= TIMESTAMP '2024-02-01' AND created < TIMESTAMP '2024-03-01'
)
SELECT *, 'new' AS loaded_by FROM batch
UNION ALL
SELECT id, dict1_id, dict2_id, comments, created, modified, load_id
FROM fact_actual ANTI JOIN batch USING (id)
WHERE NOT (created >= TIMESTAMP '2024-02-01' AND created < TIMESTAMP '2024-03-01')
