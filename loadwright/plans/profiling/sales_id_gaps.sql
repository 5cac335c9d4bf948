-- Stretches of missing sale ids.
SELECT
    lag(salesid) OVER ids + 1 AS gap_start,
    salesid - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_ids,
    lag(max(saletime)) OVER ids AS time_before,
    min(saletime) AS time_after
FROM ticket_sales
GROUP BY salesid
WINDOW ids AS (ORDER BY salesid)
QUALIFY missing_ids > 0
