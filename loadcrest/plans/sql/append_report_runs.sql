-- The report on the rows before March as run 1, and on all rows as run 2.
WITH cells AS (
    UNPIVOT (
        SELECT elem_id, set_n, source_db, source_table, table_ord, row_ord, written_at,
            coalesce(if(isnan(COLUMNS('^as.*')), NULL, COLUMNS('^as.*')), 0) AS "\0"
        FROM result_rows
        WHERE elem_id IS NOT NULL AND set_n IS NOT NULL
    ) ON COLUMNS('^as.*') INTO NAME reinforcement_type VALUE reading
), first_run AS (
    SELECT elem_id AS element_id, reinforcement_type, reading AS max_value, source_db, source_table,
        set_n AS source_set_n
    FROM cells
    WHERE written_at < TIMESTAMP '2024-03-01'
    QUALIFY row_number() OVER (
        PARTITION BY elem_id, reinforcement_type ORDER BY reading DESC, source_db, table_ord, row_ord) = 1
), second_run AS (
    SELECT elem_id AS element_id, reinforcement_type, reading AS max_value, source_db, source_table,
        set_n AS source_set_n
    FROM cells
    QUALIFY row_number() OVER (
        PARTITION BY elem_id, reinforcement_type ORDER BY reading DESC, source_db, table_ord, row_ord) = 1
)
SELECT 1::BIGINT AS run_no, * FROM first_run
UNION ALL
SELECT 2, * FROM second_run
