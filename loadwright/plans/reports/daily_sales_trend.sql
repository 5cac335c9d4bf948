-- Sales per date, with seven-day and year-to-date revenue.
WITH sale AS (
    SELECT DISTINCT ON (salesid) * FROM ticket_sales ORDER BY ALL DESC NULLS LAST
),
calendar AS (
    SELECT DISTINCT ON (dateid) * FROM calendar_days ORDER BY ALL DESC NULLS LAST
)
SELECT
    caldate,
    count(salesid) AS sale_count,
    coalesce(sum(qtysold), 0)::BIGINT AS tickets,
    coalesce(sum(pricepaid), 0)::DECIMAL(18, 2) AS revenue,
    (sum(revenue) OVER (ORDER BY caldate RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(28, 2) AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY year(caldate) ORDER BY caldate))::DECIMAL(28, 2) AS revenue_ytd
FROM calendar LEFT JOIN sale USING (dateid)
GROUP BY caldate
