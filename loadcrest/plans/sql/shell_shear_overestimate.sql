-- Per shell and end, the sum of the shear maxima against the maximum of the shear sum.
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
SELECT elem_id, elem_end, max(asw1) + max(asw2) AS sum_of_maxima, max(asw1 + asw2) AS maximum_of_sum,
    sum_of_maxima - maximum_of_sum AS overestimate
FROM ends
GROUP BY elem_id, elem_end
