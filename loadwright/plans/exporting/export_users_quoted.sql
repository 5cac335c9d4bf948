-- Each user as a record in which only the text that needs it is quoted.
WITH texts AS (
    SELECT userid, [UNPACK(COLUMNS(*)::VARCHAR)] AS fields FROM ticket_users
)
SELECT
    userid,
    array_to_string([
        CASE
            WHEN field = '' OR regexp_matches(field, '[|"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
            ELSE coalesce(field, '')
        END
        FOR field IN fields
    ], '|') AS record
FROM texts
