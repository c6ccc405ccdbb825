-- Parents that requests name and the dictionaries lack.
WITH links AS (
    SELECT 'dict1_id' AS parent_column, dict1_id AS parent_id, change_id, received_at
    FROM table_data_changes
    UNION ALL
    SELECT 'dict2_id', dict2_id, change_id, received_at FROM table_data_changes
),
parents AS (
    SELECT 'dict1_id' AS parent_column, dict_id AS parent_id FROM dict1_data
    UNION ALL
    SELECT 'dict2_id', dict_id FROM dict2_data
)
SELECT parent_column, parent_id, count(DISTINCT change_id) AS request_count,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM links ANTI JOIN parents USING (parent_column, parent_id)
WHERE parent_id IS NOT NULL
GROUP BY parent_column, parent_id
