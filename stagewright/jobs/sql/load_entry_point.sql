-- The size of each stage table after five calls on an unchanging source.
WITH calls (call_no, applied) AS (
    VALUES (1, 'initial:append'), (2, 'incremental:append'), (3, 'initial:append'),
        (4, 'incremental:merge'), (5, NULL)
),
sizes AS (
    SELECT 'dict1_data' AS table_name, count(*) AS copied, count(modified) AS appended
    FROM dict1_data
    UNION ALL BY NAME
    SELECT 'dict2_data' AS table_name, count(*) AS copied, count(*) AS appended FROM dict2_data
    UNION ALL BY NAME
    SELECT 'table_data' AS table_name, count(*) AS copied, count(modified) AS appended
    FROM table_data
)
SELECT call_no, table_name, applied IS NOT NULL AS accepted, applied,
    copied + if(call_no = 2, appended, 0) AS stage_rows
FROM calls, sizes
