-- Sales to their own seller or with a commission above the price.
SELECT salesid, buyerid = sellerid AS own_purchase, pricepaid < commission AS fee_above_price
FROM ticket_sales
WHERE own_purchase OR fee_above_price
