-- The full path of each landed file.
SELECT file_id, concat(folder, '/', file_name) AS path FROM landed_files
