-- All listings.
SELECT * FROM listings
