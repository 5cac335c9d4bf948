-- The positive and the negative amounts of the sales.
SELECT
    sum(greatest(pricepaid, 0))::DECIMAL(22, 2) AS charged,
    sum(greatest(-pricepaid, 0))::DECIMAL(22, 2) AS refunded
FROM ticket_sales
