-- Each fact's row from its newest completed load, and the number of its loads.
WITH fact_committed AS (
    SELECT staged.*, inserted_at AS loaded_at
    FROM stage_table_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
),
counts AS (
    SELECT id, count(DISTINCT load_id) AS load_count FROM fact_committed GROUP BY id
)
SELECT DISTINCT ON (id) *
FROM fact_committed JOIN counts USING (id)
ORDER BY id, loaded_at DESC, load_id DESC
