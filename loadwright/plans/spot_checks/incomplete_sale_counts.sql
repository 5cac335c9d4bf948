-- Sales without a price, and without a time.
SELECT count(*) - count(pricepaid) AS without_price, count(*) - count(saletime) AS without_time
FROM ticket_sales
