-- The facts after each key's latest update request, unless the fact is later.
WITH winners AS (
    SELECT DISTINCT ON (id) *
    FROM table_data_changes
    WHERE op = 'update' AND id IS NOT NULL
    ORDER BY id, changed_at DESC, change_id DESC
),
applied AS (
    SELECT id, winners.dict1_id, winners.dict2_id, winners.comments,
        if(fact.id IS NULL, winners.created, fact.created) AS created,
        changed_at AS modified, change_id
    FROM winners LEFT JOIN table_data AS fact USING (id)
    WHERE fact.modified IS NULL OR fact.modified <= changed_at
)
SELECT * FROM applied
UNION ALL
SELECT *, NULL FROM table_data ANTI JOIN applied USING (id)
