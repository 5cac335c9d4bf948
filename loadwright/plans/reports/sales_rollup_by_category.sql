-- Sales by quarter, category group and category, with subtotals.
WITH sale AS (
    SELECT DISTINCT ON (salesid) * FROM ticket_sales ORDER BY ALL DESC NULLS LAST
),
event AS (
    SELECT DISTINCT ON (eventid) * FROM ticket_events ORDER BY ALL DESC NULLS LAST
),
category AS (
    SELECT DISTINCT ON (catid) * FROM categories ORDER BY ALL DESC NULLS LAST
),
calendar AS (
    SELECT DISTINCT ON (dateid) * FROM calendar_days ORDER BY ALL DESC NULLS LAST
)
SELECT
    (3 - bit_count(grouping(qtr, catgroup, catname)))::INT AS level, year, qtr, catgroup, catname,
    count(*) AS sale_count,
    sum(qtysold)::BIGINT AS tickets,
    count(DISTINCT buyerid) AS buyers,
    sum(pricepaid)::DECIMAL(18, 2) AS revenue,
    sum(commission)::DECIMAL(18, 2) AS commission
FROM sale
LEFT JOIN (SELECT dateid, year, rtrim(qtr, ' ') AS qtr FROM calendar) USING (dateid)
LEFT JOIN event USING (eventid)
LEFT JOIN category USING (catid)
GROUP BY GROUPING SETS ((year, qtr, catgroup, catname), (year, qtr, catgroup), (year, qtr), ())
HAVING sale_count > 0
