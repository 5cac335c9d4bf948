-- The first defect of each listing row.
SELECT
    listid,
    CASE
        WHEN numtickets < 1 THEN 'no tickets'
        WHEN coalesce(priceperticket, 0) <= 0 THEN 'no price'
        WHEN totalprice != numtickets * priceperticket THEN 'wrong total'
    END AS defect
FROM listings
