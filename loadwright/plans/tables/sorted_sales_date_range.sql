-- The sales of March 2008 per day id and event.
SELECT
    dateid, eventid, count(*) AS sale_count, sum(qtysold)::BIGINT AS tickets,
    sum(pricepaid)::DECIMAL(18, 2) AS revenue
FROM ticket_sales
WHERE dateid IN (SELECT dateid FROM calendar_days WHERE caldate BETWEEN '2008-03-01' AND '2008-03-31')
GROUP BY ALL
