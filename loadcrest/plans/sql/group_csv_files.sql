-- Each file's status, database and table, and the size of its group.
WITH named AS (
    SELECT *, suffix(file_name, '.csv') AND contains(file_name, '_') AS usable,
        if(usable, regexp_extract(file_name, '(?s)^(.*)_([^_]*)\.csv$', 1), NULL) AS db_name,
        if(usable, regexp_extract(file_name, '(?s)^(.*)_([^_]*)\.csv$', 2), NULL) AS table_name
    FROM csv_files
)
SELECT folder, file_name,
    CASE WHEN NOT suffix(file_name, '.csv') THEN 'not_csv' WHEN NOT usable THEN 'no_prefix'
        WHEN content IS NULL THEN 'unreadable' WHEN content = '' THEN 'empty'
        WHEN table_name IN ('Elements', 'Enveloped Reinforcement') THEN 'fixed' ELSE 'inferred' END AS status,
    db_name, table_name, if(usable, count(*) OVER (PARTITION BY folder, db_name), NULL) AS group_files
FROM named
