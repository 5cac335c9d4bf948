-- How often the values of each id column repeat (for tables that have rows).
WITH cells AS (
    SELECT 'ticket_users' AS table_name, column_name, value
    FROM ticket_users UNPIVOT (value FOR column_name IN (userid))
    UNION ALL
    SELECT 'venues' AS table_name, column_name, value
    FROM venues UNPIVOT (value FOR column_name IN (venueid))
    UNION ALL
    SELECT 'categories' AS table_name, column_name, value
    FROM categories UNPIVOT (value FOR column_name IN (catid))
    UNION ALL
    SELECT 'calendar_days' AS table_name, column_name, value
    FROM calendar_days UNPIVOT (value FOR column_name IN (dateid))
    UNION ALL
    SELECT 'ticket_events' AS table_name, column_name, value
    FROM ticket_events UNPIVOT (value FOR column_name IN (eventid, venueid, catid, dateid))
    UNION ALL
    SELECT 'listings' AS table_name, column_name, value
    FROM listings UNPIVOT (value FOR column_name IN (listid, sellerid, eventid, dateid))
    UNION ALL
    SELECT 'ticket_sales' AS table_name, column_name, value
    FROM ticket_sales UNPIVOT (value FOR column_name IN (salesid, listid, sellerid, buyerid, eventid, dateid))
)
SELECT
    table_name, column_name,
    count(*) AS id_count,
    count(*) FILTER (n > 1) AS duplicate_id_count,
    sum(n)::BIGINT AS total_row_count,
    sum(n * (n > 1)::INT)::BIGINT AS duplicate_row_count
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
