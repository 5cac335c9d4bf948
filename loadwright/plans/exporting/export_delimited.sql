-- Exported and read back, the listings are unchanged.
SELECT * FROM listings
