-- Sale rows that contradict their listing.
WITH listing AS (
    SELECT DISTINCT ON (listid) * FROM listings ORDER BY ALL DESC NULLS LAST
)
SELECT
    salesid, listid,
    sale.sellerid != listing.sellerid AS wrong_seller,
    sale.eventid != listing.eventid AS wrong_event,
    (pricepaid != qtysold * priceperticket) IS TRUE AS wrong_price,
    (saletime < listtime) IS TRUE AS sold_before_listed
FROM ticket_sales AS sale JOIN listing USING (listid)
WHERE wrong_seller OR wrong_event OR wrong_price OR sold_before_listed
