-- Listings whose total is not tickets times price.
SELECT listid, numtickets, priceperticket, totalprice
FROM listings
WHERE totalprice - numtickets * priceperticket != 0
