-- Every pair of a listing row and a sale row with one listid.
SELECT
    listid, listings.sellerid, numtickets, priceperticket, salesid, qtysold, pricepaid,
    (saletime::DATE - listtime::DATE)::INT AS days_to_sale
FROM listings JOIN ticket_sales USING (listid)
