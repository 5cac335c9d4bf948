-- Tickets listed and sold, and the payout, per seller.
WITH sale AS (
    SELECT DISTINCT ON (salesid) * FROM ticket_sales ORDER BY ALL DESC NULLS LAST
),
listing AS (
    SELECT DISTINCT ON (listid) * FROM listings ORDER BY ALL DESC NULLS LAST
),
sold AS (
    SELECT listid, sum(qtysold) AS tickets, sum(coalesce(pricepaid, 0) - coalesce(commission, 0)) AS net
    FROM sale GROUP BY listid
)
SELECT
    sellerid,
    count(*) AS listing_count,
    count(*) - count(tickets) AS unsold_listings,
    sum(numtickets)::BIGINT AS tickets_listed,
    coalesce(sum(tickets), 0)::BIGINT AS tickets_sold,
    tickets_sold / nullif(tickets_listed, 0) AS sell_through,
    coalesce(sum(net), 0)::DECIMAL(19, 2) AS payout
FROM listing LEFT JOIN sold USING (listid)
GROUP BY sellerid
