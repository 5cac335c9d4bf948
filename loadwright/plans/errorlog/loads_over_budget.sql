-- Each logged load against its error budget.
WITH named AS (
    SELECT trim(name, ' ') AS table_name, load_errors.*
    FROM load_errors JOIN table_registry ON tbl = id
)
SELECT
    table_name, query,
    min(starttime) AS starttime,
    count(DISTINCT (trim(filename, ' '), line_number)) AS rejects,
    CASE table_name WHEN 'listings' THEN 5 WHEN 'ticket_sales' THEN 100 ELSE 0 END AS budget,
    rejects >= budget AS failed,
    CASE WHEN rejects < budget THEN budget - rejects - 1 END AS headroom
FROM named
GROUP BY table_name, query
