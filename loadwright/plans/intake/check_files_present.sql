-- Every expected or landed path, with its status.
WITH expected AS (
    SELECT folder, file_name, max(due_at) AS due_at, true AS is_expected FROM expected_files GROUP BY ALL
),
landed AS (
    SELECT folder, file_name, min(landed_at) AS first_landed_at, count(*) AS n
    FROM landed_files GROUP BY ALL
)
SELECT
    folder, file_name, due_at, first_landed_at, coalesce(n, 0) AS landings,
    CASE
        WHEN n IS NULL THEN 'missing'
        WHEN is_expected IS NULL THEN 'unexpected'
        WHEN first_landed_at > due_at THEN 'late'
        ELSE 'present'
    END AS status
FROM expected FULL JOIN landed USING (folder, file_name)
