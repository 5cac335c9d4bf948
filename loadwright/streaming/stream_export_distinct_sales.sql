-- Each distinct sale row once.
SELECT DISTINCT * FROM ticket_sales
