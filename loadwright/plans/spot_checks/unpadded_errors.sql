-- The error log without padding.
SELECT
    query, trim(filename, ' ') AS filename, line_number, trim(colname, ' ') AS colname,
    trim(err_reason, ' ') AS err_reason
FROM load_errors
