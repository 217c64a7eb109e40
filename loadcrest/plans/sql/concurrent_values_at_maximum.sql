-- For each element and area column, the whole row that holds its maximum.
WITH cells AS (
    UNPIVOT (
        SELECT elem_id, set_n, source_db, source_table, table_ord, row_ord,
            if(isnan(COLUMNS('^as.*')), NULL, COLUMNS('^as.*')) AS "\0"
        FROM result_rows
        WHERE elem_id IS NOT NULL AND set_n IS NOT NULL
    ) ON COLUMNS('^as.*') INTO NAME reinforcement_type VALUE reading
), leaders AS (
    SELECT reinforcement_type AS leading_type, source_db, table_ord, row_ord
    FROM cells
    QUALIFY row_number() OVER (
        PARTITION BY elem_id, reinforcement_type ORDER BY reading DESC, source_db, table_ord, row_ord) = 1
)
SELECT DISTINCT elem_id, leading_type, set_n, source_db, source_table,
    if(isnan(COLUMNS('^as.*')), NULL, COLUMNS('^as.*')) AS "\0"
FROM leaders JOIN result_rows USING (source_db, table_ord, row_ord)
