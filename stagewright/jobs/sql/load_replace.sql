-- The source's facts and nothing else.
SELECT *, 'new' AS loaded_by FROM table_data
