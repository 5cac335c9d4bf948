-- Per sender and month: the files that were due, and how many came on time, late or not at all.
WITH due AS (
    SELECT folder, file_name, max(due_at) AS due_at
    FROM expected_files
    WHERE due_at IS NOT NULL
    GROUP BY ALL
), landings AS (
    SELECT folder, file_name, min(landed_at) AS landed_at FROM landed_files GROUP BY ALL
), senders AS (
    SELECT folder, first(sender ORDER BY landed_at, file_id) AS sender FROM landed_files GROUP BY ALL
), delays AS (
    SELECT sender, due_at, epoch_us(landed_at) - epoch_us(due_at) AS delay
    FROM due LEFT JOIN landings USING (folder, file_name) LEFT JOIN senders USING (folder)
)
SELECT
    sender,
    date_trunc('month', due_at)::DATE AS month,
    count(*) AS files_due,
    count(*) FILTER (delay <= 0) AS on_time,
    count(*) FILTER (delay > 0) AS late,
    count(*) FILTER (delay IS NULL) AS missing,
    avg(delay // 1000000) FILTER (delay > 0) AS mean_seconds_late,
    max(delay // 1000000) FILTER (delay > 0) AS max_seconds_late
FROM delays
GROUP BY ALL
