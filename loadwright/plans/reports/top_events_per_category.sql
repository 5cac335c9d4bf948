-- The five highest-grossing events of each category.
WITH sale AS (
    SELECT DISTINCT ON (salesid) * FROM ticket_sales ORDER BY ALL DESC NULLS LAST
),
event AS (
    SELECT DISTINCT ON (eventid) * FROM ticket_events ORDER BY ALL DESC NULLS LAST
)
SELECT
    catid,
    (row_number() OVER (PARTITION BY catid ORDER BY sum(pricepaid) DESC, eventid))::INT AS "position",
    eventid, eventname,
    sum(pricepaid)::DECIMAL(18, 2) AS revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY catid), 0)::DOUBLE AS share
FROM sale JOIN event USING (eventid)
WHERE pricepaid IS NOT NULL
GROUP BY catid, eventid, eventname
QUALIFY "position" <= 5
