-- Distinct errors and loads per table name and sliding hour.
WITH named AS (
    SELECT trim(name, ' ') AS table_name, load_errors.*
    FROM load_errors JOIN table_registry ON tbl = id
)
SELECT
    table_name,
    time_bucket(INTERVAL 15 MINUTE, starttime) - quarters * INTERVAL 15 MINUTE AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT (tbl, query, starttime, trim(filename, ' '), line_number)) AS errors,
    count(DISTINCT query) AS loads
FROM (SELECT *, unnest(range(4)) AS quarters FROM named)
GROUP BY 1, 2
