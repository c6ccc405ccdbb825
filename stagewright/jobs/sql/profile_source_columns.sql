-- Counts and text lengths of every source column.
WITH profiles (
    table_name, column_name, column_no, data_type, total, filled, different, low, high
) AS (
    SELECT 'dict1_data', 'dict_id', 1, 'bigint', count(*), count(dict_id),
        count(DISTINCT dict_id), NULL, NULL FROM dict1_data
    UNION ALL
    SELECT 'dict1_data', 'dict_value', 2, 'string', count(*), count(dict_value),
        count(DISTINCT dict_value), min(length(dict_value)), max(length(dict_value)) FROM dict1_data
    UNION ALL
    SELECT 'dict1_data', 'created', 3, 'timestamp_ntz', count(*), count(created),
        count(DISTINCT created), NULL, NULL FROM dict1_data
    UNION ALL
    SELECT 'dict1_data', 'modified', 4, 'timestamp_ntz', count(*), count(modified),
        count(DISTINCT modified), NULL, NULL FROM dict1_data
    UNION ALL
    SELECT 'dict2_data', 'dict_id', 1, 'bigint', count(*), count(dict_id),
        count(DISTINCT dict_id), NULL, NULL FROM dict2_data
    UNION ALL
    SELECT 'dict2_data', 'dict_value', 2, 'string', count(*), count(dict_value),
        count(DISTINCT dict_value), min(length(dict_value)), max(length(dict_value)) FROM dict2_data
    UNION ALL
    SELECT 'table_data', 'id', 1, 'bigint', count(*), count(id),
        count(DISTINCT id), NULL, NULL FROM table_data
    UNION ALL
    SELECT 'table_data', 'dict1_id', 2, 'bigint', count(*), count(dict1_id),
        count(DISTINCT dict1_id), NULL, NULL FROM table_data
    UNION ALL
    SELECT 'table_data', 'dict2_id', 3, 'bigint', count(*), count(dict2_id),
        count(DISTINCT dict2_id), NULL, NULL FROM table_data
    UNION ALL
    SELECT 'table_data', 'comments', 4, 'string', count(*), count(comments),
        count(DISTINCT comments), min(length(comments)), max(length(comments)) FROM table_data
    UNION ALL
    SELECT 'table_data', 'created', 5, 'timestamp_ntz', count(*), count(created),
        count(DISTINCT created), NULL, NULL FROM table_data
    UNION ALL
    SELECT 'table_data', 'modified', 6, 'timestamp_ntz', count(*), count(modified),
        count(DISTINCT modified), NULL, NULL FROM table_data
)
SELECT table_name, column_name, column_no, data_type, total AS row_count,
    total - filled AS null_count, different AS distinct_count,
    CAST(low AS INTEGER) AS min_length, CAST(high AS INTEGER) AS max_length
FROM profiles
