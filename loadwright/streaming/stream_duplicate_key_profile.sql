-- How often listing ids repeat, once all rows have arrived.
SELECT
    count(*) AS id_count,
    count(*) FILTER (n > 1) AS duplicate_id_count,
    sum(n)::BIGINT AS total_row_count,
    sum(n * (n > 1)::INT)::BIGINT AS duplicate_row_count
FROM (SELECT count(*) AS n FROM listings GROUP BY listid)
