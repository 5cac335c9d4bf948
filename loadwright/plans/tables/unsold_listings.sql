-- Listings without a sale.
SELECT * FROM listings ANTI JOIN ticket_sales USING (listid)
