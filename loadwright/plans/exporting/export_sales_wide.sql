-- Each sale row with its day, event, venue, category, buyer and seller.
WITH event AS (
    SELECT DISTINCT ON (eventid) * FROM ticket_events ORDER BY ALL DESC NULLS LAST
),
venue AS (
    SELECT DISTINCT ON (venueid) * FROM venues ORDER BY ALL DESC NULLS LAST
),
category AS (
    SELECT DISTINCT ON (catid) * FROM categories ORDER BY ALL DESC NULLS LAST
),
calendar AS (
    SELECT DISTINCT ON (dateid) * FROM calendar_days ORDER BY ALL DESC NULLS LAST
),
account AS (
    SELECT DISTINCT ON (userid) * FROM ticket_users ORDER BY ALL DESC NULLS LAST
)
SELECT
    salesid, qtysold, pricepaid, caldate, holiday, eventname, venuename, venuestate, catgroup, catname,
    buyer.username AS buyer_name, buyer.state AS buyer_state, seller.username AS seller_name
FROM ticket_sales
LEFT JOIN calendar USING (dateid)
LEFT JOIN event USING (eventid)
LEFT JOIN venue USING (venueid)
LEFT JOIN category USING (catid)
LEFT JOIN account AS buyer ON buyerid = buyer.userid
LEFT JOIN account AS seller ON sellerid = seller.userid
