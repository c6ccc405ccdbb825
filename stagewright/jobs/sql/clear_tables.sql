-- The size of each source table before it is emptied.
WITH relations AS (
    SELECT 'dict1_data' AS relation_name, false AS is_view, count(*) AS rows_before FROM dict1_data
    UNION ALL BY NAME
    SELECT 'dict2_data' AS relation_name, false AS is_view, count(*) AS rows_before FROM dict2_data
    UNION ALL BY NAME
    SELECT 'table_data' AS relation_name, false AS is_view, count(*) AS rows_before FROM table_data
)
SELECT *, CAST(0 AS BIGINT) AS rows_after, true AS schema_kept FROM relations
