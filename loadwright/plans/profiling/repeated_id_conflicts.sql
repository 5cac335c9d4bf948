-- Repeated ids, with the columns in which their rows disagree.
WITH all_rows AS (
    SELECT 'ticket_users' AS table_name, userid AS id, to_json(t) AS fields FROM ticket_users AS t
    UNION ALL SELECT 'ticket_events', eventid, to_json(t) FROM ticket_events AS t
    UNION ALL SELECT 'listings', listid, to_json(t) FROM listings AS t
    UNION ALL SELECT 'ticket_sales', salesid, to_json(t) FROM ticket_sales AS t
),
repeated AS (
    SELECT table_name, id, count(*) AS row_count, list(DISTINCT fields) AS variants
    FROM all_rows GROUP BY ALL HAVING row_count > 1
)
SELECT
    table_name, id, row_count, len(variants) AS versions,
    coalesce(array_to_string([
        name FOR name IN json_keys(variants[1])
        IF list_unique([json_extract(one, name) FOR one IN variants]) > 1
    ], ','), '') AS differing_columns
FROM repeated
