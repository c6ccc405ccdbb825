-- Every source fact with the text of its parents.
SELECT *,
    (SELECT dict_value FROM dict1_data WHERE dict_id = dict1_id) AS dict1_value,
    (SELECT dict_value FROM dict2_data WHERE dict_id = dict2_id) AS dict2_value
FROM table_data
