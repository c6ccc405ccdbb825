-- All versions loaded after the cutoff, and each fact's last one before it.
WITH fact_committed AS (
    SELECT staged.*, inserted_at AS loaded_at
    FROM stage_table_data AS staged JOIN stage_loads USING (load_id)
    WHERE status = 0
)
SELECT * EXCLUDE (loaded_at) FROM fact_committed WHERE loaded_at > TIMESTAMP '2024-02-15'
UNION
SELECT * EXCLUDE (loaded_at) FROM fact_committed WHERE loaded_at <= TIMESTAMP '2024-02-15'
QUALIFY rank() OVER (PARTITION BY id ORDER BY loaded_at DESC, load_id DESC) = 1
