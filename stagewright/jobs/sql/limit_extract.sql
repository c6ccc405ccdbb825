-- The hundred most recently changed facts.
SELECT * FROM table_data
QUALIFY row_number() OVER (ORDER BY coalesce(modified, created) DESC, id) <= 100
