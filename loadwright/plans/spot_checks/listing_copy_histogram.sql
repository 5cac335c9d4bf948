-- How many listings have one row, two rows and so on.
SELECT times_loaded, count(DISTINCT listid) AS listing_count
FROM (SELECT listid, count(*) OVER (PARTITION BY listid) AS times_loaded FROM listings)
GROUP BY ALL
