-- Errors per table id and day, against the seven days before.
WITH busy AS (
    SELECT tbl, starttime::DATE AS day, count(DISTINCT (query, trim(filename, ' '), line_number)) AS n
    FROM load_errors GROUP BY ALL
),
days AS (
    SELECT tbl, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM busy GROUP BY tbl
)
SELECT
    days.tbl, days.day,
    coalesce(sum(n) FILTER (busy.day = days.day), 0)::BIGINT AS errors,
    coalesce(sum(n) FILTER (busy.day < days.day), 0)::BIGINT AS previous_week,
    errors >= 10 AND 7 * errors > 3 * previous_week AS is_spike
FROM days LEFT JOIN busy ON busy.tbl = days.tbl AND busy.day BETWEEN days.day - 7 AND days.day
GROUP BY days.tbl, days.day
