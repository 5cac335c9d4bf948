-- Each log row once per name of its table.
SELECT name, query, line_number, err_code
FROM load_errors JOIN (SELECT DISTINCT id AS tbl, trim(name, ' ') AS name FROM table_registry) USING (tbl)
