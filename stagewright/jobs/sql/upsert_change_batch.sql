-- The facts after each key's latest update request replaced or added its row.
WITH winners AS (
    SELECT DISTINCT ON (id) *
    FROM table_data_changes
    WHERE op = 'update' AND id IS NOT NULL
    ORDER BY id, changed_at DESC, change_id DESC
)
SELECT id, dict1_id, dict2_id, comments, created, changed_at AS modified,
    if(id IN (SELECT id FROM table_data), 'updated', 'inserted') AS outcome
FROM winners
UNION ALL
SELECT *, 'kept' FROM table_data ANTI JOIN winners USING (id)
