-- Listing rows per seller.
SELECT sellerid, count(*) AS rows_count FROM listings GROUP BY ALL
