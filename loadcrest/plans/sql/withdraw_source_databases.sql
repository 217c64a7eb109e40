-- The full report beside the report without trial databases.
WITH cells AS (
    UNPIVOT (
        SELECT elem_id, set_n, source_db, source_table, table_ord, row_ord,
            coalesce(if(isnan(COLUMNS('^as.*')), NULL, COLUMNS('^as.*')), 0) AS "\0"
        FROM result_rows
        WHERE elem_id IS NOT NULL AND set_n IS NOT NULL
    ) ON COLUMNS('^as.*') INTO NAME reinforcement_type VALUE reading
), stored AS (
    SELECT elem_id AS element_id, reinforcement_type, reading AS max_value, source_db, source_table,
        set_n AS source_set_n
    FROM cells
    QUALIFY row_number() OVER (
        PARTITION BY elem_id, reinforcement_type ORDER BY reading DESC, source_db, table_ord, row_ord) = 1
), remaining AS (
    SELECT elem_id AS element_id, reinforcement_type, reading AS max_value, source_db, source_table,
        set_n AS source_set_n
    FROM cells
    WHERE NOT suffix(source_db, '_draft.db')
    QUALIFY row_number() OVER (
        PARTITION BY elem_id, reinforcement_type ORDER BY reading DESC, source_db, table_ord, row_ord) = 1
)
SELECT element_id, reinforcement_type, r.max_value, r.source_db, r.source_table, r.source_set_n,
    s.max_value AS previous_value,
    CASE WHEN NOT suffix(s.source_db, '_draft.db') THEN 'kept'
        WHEN r.max_value IS NULL THEN 'deleted' ELSE 'replaced' END AS outcome
FROM stored s LEFT JOIN remaining r USING (element_id, reinforcement_type)
