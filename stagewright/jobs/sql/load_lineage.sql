-- All facts from the initial load, and the stamped ones again from the incremental one.
SELECT *, 'initial' AS load_mode FROM table_data
UNION ALL
SELECT *, 'incremental' FROM table_data WHERE modified IS NOT NULL
