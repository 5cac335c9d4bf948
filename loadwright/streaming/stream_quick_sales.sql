-- Pairs of a listing and a sale of it within the hour.
SELECT listid, salesid, listings.sellerid, priceperticket, listtime, saletime
FROM listings JOIN ticket_sales USING (listid)
WHERE saletime BETWEEN listtime AND listtime + INTERVAL 1 HOUR
