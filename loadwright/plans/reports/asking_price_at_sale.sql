-- Each sale with the newest priced listing of its event at that moment.
WITH sale AS (
    SELECT DISTINCT ON (salesid) * FROM ticket_sales ORDER BY ALL DESC NULLS LAST
),
listing AS (
    SELECT DISTINCT ON (listid) * FROM listings ORDER BY ALL DESC NULLS LAST
),
offer AS (
    SELECT DISTINCT ON (eventid, listtime) * FROM listing
    WHERE priceperticket IS NOT NULL AND listtime IS NOT NULL
    ORDER BY listid DESC
)
SELECT
    salesid, sale.eventid, qtysold, pricepaid,
    offer.listid AS newest_listid, listtime AS newest_listtime, priceperticket AS asking_price
FROM sale ASOF LEFT JOIN offer ON sale.eventid = offer.eventid AND saletime >= listtime
