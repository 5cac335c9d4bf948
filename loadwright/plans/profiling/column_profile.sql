-- Counts and extremes of every column.
WITH profiles AS (
    SELECT 'ticket_users' AS table_name, name, unnest(value) FROM (UNPIVOT (
        SELECT {
            kind: typeof(min(COLUMNS(*))), n: count(*), filled: count(COLUMNS(*)),
            different: count(DISTINCT COLUMNS(*)), low: min(COLUMNS(*))::VARCHAR,
            high: max(COLUMNS(*))::VARCHAR, longest: max(length(COLUMNS(*)::VARCHAR))
        } AS "\0" FROM ticket_users
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'venues' AS table_name, name, unnest(value) FROM (UNPIVOT (
        SELECT {
            kind: typeof(min(COLUMNS(*))), n: count(*), filled: count(COLUMNS(*)),
            different: count(DISTINCT COLUMNS(*)), low: min(COLUMNS(*))::VARCHAR,
            high: max(COLUMNS(*))::VARCHAR, longest: max(length(COLUMNS(*)::VARCHAR))
        } AS "\0" FROM venues
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'categories' AS table_name, name, unnest(value) FROM (UNPIVOT (
        SELECT {
            kind: typeof(min(COLUMNS(*))), n: count(*), filled: count(COLUMNS(*)),
            different: count(DISTINCT COLUMNS(*)), low: min(COLUMNS(*))::VARCHAR,
            high: max(COLUMNS(*))::VARCHAR, longest: max(length(COLUMNS(*)::VARCHAR))
        } AS "\0" FROM categories
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'calendar_days' AS table_name, name, unnest(value) FROM (UNPIVOT (
        SELECT {
            kind: typeof(min(COLUMNS(*))), n: count(*), filled: count(COLUMNS(*)),
            different: count(DISTINCT COLUMNS(*)), low: min(COLUMNS(*))::VARCHAR,
            high: max(COLUMNS(*))::VARCHAR, longest: max(length(COLUMNS(*)::VARCHAR))
        } AS "\0" FROM calendar_days
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'ticket_events' AS table_name, name, unnest(value) FROM (UNPIVOT (
        SELECT {
            kind: typeof(min(COLUMNS(*))), n: count(*), filled: count(COLUMNS(*)),
            different: count(DISTINCT COLUMNS(*)), low: min(COLUMNS(*))::VARCHAR,
            high: max(COLUMNS(*))::VARCHAR, longest: max(length(COLUMNS(*)::VARCHAR))
        } AS "\0" FROM ticket_events
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'listings' AS table_name, name, unnest(value) FROM (UNPIVOT (
        SELECT {
            kind: typeof(min(COLUMNS(*))), n: count(*), filled: count(COLUMNS(*)),
            different: count(DISTINCT COLUMNS(*)), low: min(COLUMNS(*))::VARCHAR,
            high: max(COLUMNS(*))::VARCHAR, longest: max(length(COLUMNS(*)::VARCHAR))
        } AS "\0" FROM listings
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'ticket_sales' AS table_name, name, unnest(value) FROM (UNPIVOT (
        SELECT {
            kind: typeof(min(COLUMNS(*))), n: count(*), filled: count(COLUMNS(*)),
            different: count(DISTINCT COLUMNS(*)), low: min(COLUMNS(*))::VARCHAR,
            high: max(COLUMNS(*))::VARCHAR, longest: max(length(COLUMNS(*)::VARCHAR))
        } AS "\0" FROM ticket_sales
    ) ON COLUMNS(*))
)
SELECT
    table_name, name AS column_name, n AS row_count, n - filled AS null_count, different AS distinct_count,
    if(kind = 'TIMESTAMP', left(low, 19), low) AS min_value,
    if(kind = 'TIMESTAMP', left(high, 19), high) AS max_value,
    if(kind = 'VARCHAR', longest, NULL)::INT AS max_length
FROM profiles
