-- Registered ids and names with their rows in the error log.
SELECT DISTINCT id, trim(name, ' ') AS name, (SELECT count(*) FROM load_errors WHERE tbl = id) AS log_rows
FROM table_registry
