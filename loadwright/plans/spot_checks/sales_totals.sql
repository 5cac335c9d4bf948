-- Tickets and revenue of all sale rows.
SELECT sum(qtysold)::BIGINT AS tickets, sum(pricepaid)::DECIMAL(18, 2) AS revenue FROM ticket_sales
