-- Stretches of consecutive rejected lines.
WITH lines AS (
    SELECT
        query, trim(filename, ' ') AS input, line_number, err_code,
        line_number - dense_rank() OVER (PARTITION BY query, trim(filename, ' ') ORDER BY line_number) AS run
    FROM load_errors
)
SELECT
    query, input, min(line_number) AS first_line, max(line_number) AS last_line,
    count(DISTINCT line_number) AS lines,
    array_to_string(list_sort(list(DISTINCT err_code)), ',') AS codes
FROM lines
GROUP BY query, input, run
