-- Rejected lines per table, column and code.
WITH named AS (
    SELECT trim(name, ' ') AS table_name, load_errors.*
    FROM load_errors JOIN table_registry ON tbl = id
)
SELECT
    table_name, trim(colname, ' ') AS colname, err_code,
    count(DISTINCT (query, trim(filename, ' '), line_number)) AS errors,
    count(DISTINCT query) AS loads,
    count(DISTINCT trim(filename, ' ')) AS files,
    min(starttime) AS first_seen,
    max(starttime) AS last_seen,
    errors / sum(errors) OVER (PARTITION BY table_name) AS share
FROM named
GROUP BY 1, 2, 3
