-- The staged facts of completed loads.
SELECT staged.*, inserted_at AS loaded_at
FROM stage_table_data AS staged JOIN stage_loads USING (load_id)
WHERE status = 0
