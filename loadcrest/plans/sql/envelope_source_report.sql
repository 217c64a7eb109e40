-- Each element's maximum per area column and the row it came from; missing values read as 0.
WITH cells AS (
    UNPIVOT (
        SELECT elem_id, set_n, source_db, source_table, table_ord, row_ord,
            coalesce(if(isnan(COLUMNS('^as.*')), NULL, COLUMNS('^as.*')), 0) AS "\0"
        FROM result_rows
        WHERE elem_id IS NOT NULL AND set_n IS NOT NULL
    ) ON COLUMNS('^as.*') INTO NAME reinforcement_type VALUE reading
)
SELECT elem_id AS element_id, reinforcement_type, reading AS max_value, source_db, source_table,
    set_n AS source_set_n
FROM cells
QUALIFY row_number() OVER (
    PARTITION BY elem_id, reinforcement_type ORDER BY reading DESC, source_db, table_ord, row_ord) = 1
