-- Listing rows per seller and event, in pages of 1,000.
WITH numbered AS (
    SELECT
        sellerid, eventid, count(*) AS rows_count,
        row_number() OVER (ORDER BY count(*) DESC, sellerid, eventid) AS "position"
    FROM listings GROUP BY sellerid, eventid
)
SELECT *, ("position" + 999) // 1000 AS page FROM numbered
