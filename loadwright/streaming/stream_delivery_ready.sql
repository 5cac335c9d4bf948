-- The deliveries whose expected files have all landed.
WITH firsts AS (
    SELECT folder, file_name, min(landed_at) AS landed_at
    FROM expected_files LEFT JOIN landed_files USING (folder, file_name)
    GROUP BY ALL
)
SELECT folder, count(*) AS files, min(landed_at) AS started_at, max(landed_at) AS ready_at
FROM firsts
GROUP BY folder
HAVING bool_and(landed_at IS NOT NULL)
