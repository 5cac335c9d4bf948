-- The seller's payout for each sale.
SELECT salesid AS sale, sellerid AS seller, pricepaid - commission AS payout FROM ticket_sales
