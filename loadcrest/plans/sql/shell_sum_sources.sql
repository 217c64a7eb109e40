-- Per shell and end, the row with the greatest shear sum.
WITH shell_rows AS (
    SELECT elem_id, set_n, source_db, source_table, table_ord, row_ord,
        coalesce(if(isnan(COLUMNS('^asw.*')), NULL, COLUMNS('^asw.*')), 0) AS "\0"
    FROM result_rows
    WHERE elem_id IN (
        SELECT elem_id FROM element_rows GROUP BY elem_id HAVING bool_and(elem_type IS NOT DISTINCT FROM 2))
), ends AS (
    SELECT *, 'i' AS elem_end, asw1i AS asw1, asw2i AS asw2 FROM shell_rows
    UNION ALL
    SELECT *, 'j', asw1j, asw2j FROM shell_rows
)
SELECT elem_id, elem_end, asw1 + asw2 AS max_sum, asw1, asw2, source_db, source_table, set_n AS source_set_n
FROM ends
QUALIFY row_number() OVER (PARTITION BY elem_id, elem_end ORDER BY max_sum DESC, source_db, table_ord, row_ord) = 1
