-- The newest row of each listing, and how many others it had.
SELECT *, count(*) OVER (PARTITION BY listid) - 1 AS removed_rows
FROM listings
QUALIFY row_number() OVER (
    PARTITION BY listid
    ORDER BY
        listtime DESC NULLS LAST, sellerid DESC, eventid DESC, dateid DESC, numtickets DESC,
        priceperticket DESC NULLS LAST, totalprice DESC NULLS LAST
) = 1
