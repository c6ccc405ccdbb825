-- The facts after each key's latest valid update request.
WITH accepted AS (
    SELECT DISTINCT *
    FROM table_data_changes
    WHERE op = 'update' AND comments IS NOT NULL AND id IN (SELECT id FROM table_data)
        AND dict1_id IN (SELECT dict_id FROM dict1_data)
        AND dict2_id IN (SELECT dict_id FROM dict2_data)
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS request_count
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id, winners.dict1_id, winners.dict2_id, winners.comments, fact.created,
    changed_at AS modified, request_count
FROM winners JOIN table_data AS fact USING (id)
UNION ALL
SELECT *, 0 FROM table_data ANTI JOIN winners USING (id)
