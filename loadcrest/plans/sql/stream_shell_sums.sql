-- Each shell's greatest shear sum at both ends.
WITH shell_rows AS (
    SELECT elem_id, set_n, source_db, source_table, table_ord, row_ord,
        coalesce(if(isnan(COLUMNS('^asw.*')), NULL, COLUMNS('^asw.*')), 0) AS "\0"
    FROM result_rows
    WHERE elem_id IN (
        SELECT elem_id FROM element_rows GROUP BY elem_id HAVING bool_and(elem_type IS NOT DISTINCT FROM 2))
)
SELECT elem_id, max(asw1i + asw2i) AS shear_sum_i, max(asw1j + asw2j) AS shear_sum_j
FROM shell_rows
GROUP BY elem_id
