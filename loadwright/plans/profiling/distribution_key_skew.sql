-- The values of each candidate key, in bands by their number of rows.
WITH cells AS (
    SELECT 'listings' AS table_name, column_name, value
    FROM listings UNPIVOT (value FOR column_name IN (listid, sellerid, eventid, dateid))
    UNION ALL
    SELECT 'ticket_sales' AS table_name, column_name, value
    FROM ticket_sales UNPIVOT (value FOR column_name IN (listid, sellerid, buyerid, eventid, dateid))
)
SELECT
    table_name, column_name,
    1::BIGINT << floor(log2(n))::INT AS band,
    count(*) AS value_count,
    sum(n)::BIGINT AS row_count,
    row_count / sum(row_count) OVER (PARTITION BY table_name, column_name) AS row_share,
    first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_rows
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY 1, 2, 3
