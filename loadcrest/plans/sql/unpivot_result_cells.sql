-- One row per distinct result row and area column.
WITH wide AS (
    SELECT DISTINCT source_db, source_table, table_ord, row_ord, elem_id, set_n,
        if(isnan(COLUMNS('^as.*')), NULL, COLUMNS('^as.*')) AS "\0"
    FROM result_rows
)
SELECT * FROM wide UNPIVOT INCLUDE NULLS (cell_value FOR reinforcement_type IN (COLUMNS('^as.*')))
