-- Rows and distinct ids of the listings.
SELECT count(*) AS row_count, count(DISTINCT listid) AS id_count FROM listings
