-- Each fact's row from its newest completed load.
SELECT DISTINCT ON (id) staged.*
FROM stage_table_data AS staged JOIN stage_loads USING (load_id)
WHERE status = 0
ORDER BY id, inserted_at DESC, load_id DESC
