-- Each retry of a file against the attempt before it.
WITH attempts AS (
    SELECT tbl, trim(filename, ' ') AS input, query, min(starttime) AS began, list(DISTINCT line_number) AS lines
    FROM load_errors GROUP BY ALL
)
SELECT
    tbl, input, query,
    (row_number() OVER tries)::INT AS attempt,
    lag(query) OVER tries AS previous_query,
    (epoch_us(began) - epoch_us(lag(began) OVER tries)) // 1000000 AS wait_seconds,
    len(list_intersect(lines, lag(lines) OVER tries)) AS still_bad,
    len(lag(lines) OVER tries) - still_bad AS repaired,
    len(lines) - still_bad AS newly_bad
FROM attempts
WINDOW tries AS (PARTITION BY tbl, input ORDER BY began, query)
QUALIFY attempt > 1
