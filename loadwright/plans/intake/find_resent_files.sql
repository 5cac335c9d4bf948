-- Files with the name and content of an earlier file.
SELECT
    file_id,
    first_value(file_id) OVER copies AS original_file_id,
    folder = first_value(folder) OVER copies AS same_folder,
    strlen(content) AS size
FROM landed_files
WINDOW copies AS (PARTITION BY file_name, content ORDER BY landed_at, file_id)
QUALIFY row_number() OVER copies > 1
