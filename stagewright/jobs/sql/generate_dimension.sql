-- As many labelled entries as the stamped dictionary has.
SELECT row_number() OVER () AS dict_id, 'Value ' || row_number() OVER () AS dict_value,
    TIMESTAMP '2024-03-01' AS created, CAST(NULL AS TIMESTAMP) AS modified
FROM dict1_data
