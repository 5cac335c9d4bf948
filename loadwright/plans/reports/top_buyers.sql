-- The ten buyers of the most tickets.
WITH sale AS (
    SELECT DISTINCT ON (salesid) * FROM ticket_sales ORDER BY ALL DESC NULLS LAST
),
account AS (
    SELECT DISTINCT ON (userid) * FROM ticket_users ORDER BY ALL DESC NULLS LAST
)
SELECT
    (row_number() OVER (ORDER BY sum(qtysold) DESC, buyerid))::INT AS "position",
    buyerid, firstname, lastname,
    sum(qtysold)::BIGINT AS tickets,
    sum(pricepaid)::DECIMAL(18, 2) AS spent
FROM sale LEFT JOIN account ON buyerid = userid
GROUP BY buyerid, firstname, lastname
QUALIFY "position" <= 10
