-- The report before March merged with that of the later rows; only a greater maximum replaces one.
WITH cells AS (
    UNPIVOT (
        SELECT elem_id, set_n, source_db, source_table, table_ord, row_ord, written_at,
            coalesce(if(isnan(COLUMNS('^as.*')), NULL, COLUMNS('^as.*')), 0) AS "\0"
        FROM result_rows
        WHERE elem_id IS NOT NULL AND set_n IS NOT NULL
    ) ON COLUMNS('^as.*') INTO NAME reinforcement_type VALUE reading
), stored AS (
    SELECT elem_id AS element_id, reinforcement_type, reading AS max_value, source_db, source_table,
        set_n AS source_set_n
    FROM cells
    WHERE written_at < TIMESTAMP '2024-03-01'
    QUALIFY row_number() OVER (
        PARTITION BY elem_id, reinforcement_type ORDER BY reading DESC, source_db, table_ord, row_ord) = 1
), batch AS (
    SELECT elem_id AS element_id, reinforcement_type, reading AS max_value, source_db, source_table,
        set_n AS source_set_n
    FROM cells
    WHERE written_at >= TIMESTAMP '2024-03-01'
    QUALIFY row_number() OVER (
        PARTITION BY elem_id, reinforcement_type ORDER BY reading DESC, source_db, table_ord, row_ord) = 1
), survivors AS (
    FROM (SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM batch)
    QUALIFY row_number() OVER (PARTITION BY element_id, reinforcement_type ORDER BY max_value DESC, is_new) = 1
)
SELECT survivors.* EXCLUDE (is_new), stored.max_value AS previous_value,
    CASE WHEN NOT is_new THEN 'kept' WHEN stored.max_value IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM survivors LEFT JOIN stored USING (element_id, reinforcement_type)
