-- The facts numbered in order of creation.
SELECT id, created, row_number() OVER (ORDER BY created, id) AS serial_key FROM table_data
