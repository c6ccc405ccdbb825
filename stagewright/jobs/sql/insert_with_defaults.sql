-- The valid insert requests under consecutive new keys.
WITH accepted AS (
    SELECT DISTINCT *
    FROM table_data_changes
    WHERE op = 'insert' AND comments IS NOT NULL
        AND dict1_id IN (SELECT dict_id FROM dict1_data)
        AND dict2_id IN (SELECT dict_id FROM dict2_data)
)
SELECT (SELECT coalesce(max(id), 0) FROM table_data) + row_number() OVER (ORDER BY change_id) AS id,
    dict1_id, dict2_id, comments, coalesce(created, changed_at) AS created,
    CAST(NULL AS TIMESTAMP) AS modified, change_id
FROM accepted
