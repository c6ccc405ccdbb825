-- Nulls per operation and required column.
WITH required (op, column_name) AS (
    VALUES ('insert', 'dict1_id'), ('insert', 'dict2_id'), ('insert', 'comments'),
        ('update', 'id'), ('update', 'dict1_id'), ('update', 'dict2_id'), ('update', 'comments')
),
checked AS (
    SELECT op, column_name, change_id, CASE column_name
        WHEN 'id' THEN id IS NULL
        WHEN 'dict1_id' THEN dict1_id IS NULL
        WHEN 'dict2_id' THEN dict2_id IS NULL
        ELSE comments IS NULL
    END AS broken
    FROM required LEFT JOIN table_data_changes USING (op)
)
SELECT op, column_name, count(change_id) AS row_count,
    count(change_id) FILTER (broken) AS null_count,
    min(change_id) FILTER (broken) AS first_change_id, null_count = 0 AS ok
FROM checked
GROUP BY op, column_name
