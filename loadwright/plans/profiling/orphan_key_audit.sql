-- Ids that their parent table lacks (for tables that have rows).
WITH cells AS (
    SELECT 'ticket_events' AS table_name, column_name, value
    FROM ticket_events UNPIVOT (value FOR column_name IN (venueid, catid, dateid))
    UNION ALL
    SELECT 'listings' AS table_name, column_name, value
    FROM listings UNPIVOT (value FOR column_name IN (sellerid, eventid, dateid))
    UNION ALL
    SELECT 'ticket_sales' AS table_name, column_name, value
    FROM ticket_sales UNPIVOT (value FOR column_name IN (listid, sellerid, buyerid, eventid, dateid))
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
links (column_name, parent_table) AS (
    VALUES
        ('venueid', 'venues'), ('catid', 'categories'), ('dateid', 'calendar_days'), ('listid', 'listings'),
        ('eventid', 'ticket_events'), ('sellerid', 'ticket_users'), ('buyerid', 'ticket_users')
)
SELECT
    table_name, column_name, links.parent_table,
    count(*) AS row_count,
    count(*) FILTER (id IS NULL) AS orphan_rows,
    count(DISTINCT value) FILTER (id IS NULL) AS orphan_ids,
    min(value) FILTER (id IS NULL) AS min_orphan_id
FROM cells
JOIN links USING (column_name)
LEFT JOIN parents ON parents.parent_table = links.parent_table AND id = value
GROUP BY ALL
