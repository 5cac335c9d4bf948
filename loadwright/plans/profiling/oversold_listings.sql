-- Listings that sold more than they offered.
WITH sale AS (
    SELECT DISTINCT ON (salesid) * FROM ticket_sales ORDER BY ALL DESC NULLS LAST
),
listing AS (
    SELECT DISTINCT ON (listid) * FROM listings ORDER BY ALL DESC NULLS LAST
),
progress AS (
    SELECT
        listid, listing.sellerid, numtickets, salesid, saletime, qtysold,
        sum(qtysold) OVER (PARTITION BY listid ORDER BY saletime NULLS LAST, salesid) AS so_far
    FROM sale JOIN listing USING (listid)
)
SELECT
    listid, sellerid, numtickets,
    sum(qtysold)::BIGINT AS tickets_sold,
    first(salesid ORDER BY saletime NULLS LAST, salesid) FILTER (so_far > numtickets) AS first_excess_salesid
FROM progress
GROUP BY ALL
HAVING tickets_sold > numtickets
