-- Result rows whose element is null or defined nowhere.
SELECT DISTINCT source_db, source_table, table_ord, row_ord, elem_id, set_n,
    if(elem_id IS NULL, 'null_id', 'unknown_element') AS reason
FROM result_rows r
WHERE NOT EXISTS (FROM element_rows e WHERE e.elem_id = r.elem_id)
