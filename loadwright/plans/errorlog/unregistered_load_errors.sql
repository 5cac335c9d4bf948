-- Errors of table ids that the registry lacks.
SELECT
    tbl,
    count(DISTINCT (query, trim(filename, ' '), line_number)) AS errors,
    count(DISTINCT query) AS loads,
    min(starttime) AS first_seen,
    max(starttime) AS last_seen,
    last(trim(filename, ' ') ORDER BY starttime, trim(filename, ' ')) AS last_input
FROM load_errors
WHERE tbl NOT IN (SELECT id FROM table_registry)
GROUP BY tbl
