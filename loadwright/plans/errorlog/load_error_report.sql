-- The distinct logged errors under each name of their table.
WITH named AS (
    SELECT trim(name, ' ') AS table_name, load_errors.*
    FROM load_errors JOIN table_registry ON tbl = id
)
SELECT
    tbl, table_name, query, starttime, trim(filename, ' ') AS input, line_number, colname, err_code,
    trim(err_reason, ' ') AS reason
FROM named
GROUP BY ALL
