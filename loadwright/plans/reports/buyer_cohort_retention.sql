-- Active buyers by month of first purchase and months since.
WITH purchases AS (
    SELECT buyerid, saletime, date_trunc('month', min(saletime) OVER (PARTITION BY buyerid))::DATE AS cohort
    FROM ticket_sales WHERE saletime IS NOT NULL
),
sizes AS (
    SELECT cohort, count(DISTINCT buyerid) AS cohort_size FROM purchases GROUP BY cohort
)
SELECT
    cohort,
    date_diff('month', cohort, saletime)::INT AS months_since,
    count(DISTINCT buyerid) AS active_buyers,
    cohort_size,
    active_buyers / cohort_size AS retention
FROM purchases JOIN sizes USING (cohort)
GROUP BY 1, 2, 4
