-- Listings that have a price.
SELECT listid, sellerid, priceperticket FROM listings WHERE priceperticket NOTNULL
