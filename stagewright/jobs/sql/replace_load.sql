-- One copy of the dictionary, written by the second run.
SELECT *, 2 AS run_no FROM dict1_data
