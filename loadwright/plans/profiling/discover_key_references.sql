-- The overlap of each id column with the ids of each other table (for tables that have rows).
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
),
parents AS (
    SELECT 'ticket_users' AS parent_table, userid AS id FROM ticket_users
    UNION SELECT 'venues', venueid FROM venues
    UNION SELECT 'categories', catid FROM categories
    UNION SELECT 'calendar_days', dateid FROM calendar_days
    UNION SELECT 'ticket_events', eventid FROM ticket_events
    UNION SELECT 'listings', listid FROM listings
    UNION SELECT 'ticket_sales', salesid FROM ticket_sales
),
column_sizes AS (
    SELECT table_name, column_name, count(DISTINCT value) AS distinct_values FROM cells GROUP BY ALL
),
parent_sizes AS (
    SELECT parent_table, count(*) AS ids FROM parents GROUP BY ALL
),
shared AS (
    SELECT table_name, column_name, parent_table, count(DISTINCT value) AS n
    FROM cells JOIN parents ON id = value GROUP BY ALL
)
SELECT
    table_name, column_name, parent_table, distinct_values,
    coalesce(n, 0) AS shared_values,
    shared_values / distinct_values AS containment,
    shared_values / ids AS coverage
FROM column_sizes
JOIN parent_sizes ON parent_table != table_name
LEFT JOIN shared USING (table_name, column_name, parent_table)
