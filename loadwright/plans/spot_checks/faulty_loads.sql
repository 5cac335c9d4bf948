-- The loads that rejected a record.
SELECT tbl, query, starttime FROM load_errors GROUP BY ALL
