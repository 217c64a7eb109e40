-- Elements solved more than once for a load set within one table.
WITH readings AS (
    SELECT DISTINCT source_db, source_table, table_ord, row_ord, elem_id, set_n,
        if(isnan(COLUMNS('^(as|reinf|crack|sw|ls).*')), NULL,
            COLUMNS('^(as|reinf|crack|sw|ls).*')) AS "\0"
    FROM result_rows
    WHERE elem_id IS NOT NULL AND set_n IS NOT NULL
)
SELECT source_db, source_table, elem_id, set_n, count(*) AS row_count,
    count(DISTINCT [*COLUMNS('^(as|reinf|crack|sw|ls).*')]) AS variant_count,
    min(row_ord) AS first_row_ord, max(row_ord) AS last_row_ord
FROM readings
GROUP BY source_db, source_table, elem_id, set_n
HAVING count(*) > 1
