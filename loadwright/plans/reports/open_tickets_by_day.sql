-- Tickets listed, sold and still open per event and day.
WITH sale AS (
    SELECT DISTINCT ON (salesid) * FROM ticket_sales ORDER BY ALL DESC NULLS LAST
),
listing AS (
    SELECT DISTINCT ON (listid) * FROM listings ORDER BY ALL DESC NULLS LAST
),
offered AS (
    SELECT eventid, listtime::DATE AS day, sum(numtickets) AS n FROM listing GROUP BY ALL
),
taken AS (
    SELECT eventid, saletime::DATE AS day, sum(qtysold) AS n FROM sale GROUP BY ALL
)
SELECT
    eventid, day,
    coalesce(offered.n, 0)::BIGINT AS listed,
    coalesce(taken.n, 0)::BIGINT AS sold,
    (sum(listed - sold) OVER (PARTITION BY eventid ORDER BY day))::BIGINT AS open_tickets
FROM offered FULL JOIN taken USING (eventid, day)
WHERE day IS NOT NULL
