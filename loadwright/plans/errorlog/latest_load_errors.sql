-- The errors of each table name's most recent load.
WITH named AS (
    SELECT trim(name, ' ') AS table_name, load_errors.*
    FROM load_errors JOIN table_registry ON tbl = id
)
SELECT DISTINCT
    table_name, query, starttime, trim(filename, ' ') AS input, line_number,
    trim(colname, ' ') AS colname, err_code, trim(err_reason, ' ') AS reason
FROM named
QUALIFY rank() OVER (PARTITION BY table_name ORDER BY starttime DESC, query DESC) = 1
