-- Each element's three most demanding load sets per area column.
WITH cells AS (
    UNPIVOT (
        SELECT elem_id, set_n, source_db, source_table, table_ord, row_ord,
            if(isnan(COLUMNS('^as.*')), NULL, COLUMNS('^as.*')) AS "\0"
        FROM result_rows
        WHERE elem_id IS NOT NULL AND set_n IS NOT NULL
    ) ON COLUMNS('^as.*') INTO NAME reinforcement_type VALUE reading
), per_set AS (
    SELECT elem_id, reinforcement_type, set_n, max(reading) AS set_value,
        first(source_db ORDER BY reading DESC, source_db) AS source_db
    FROM cells
    GROUP BY ALL
)
SELECT elem_id, reinforcement_type, row_number() OVER ranking AS place, set_n, set_value, source_db,
    max(set_value) OVER ranking - set_value AS margin
FROM per_set
WINDOW ranking AS (PARTITION BY elem_id, reinforcement_type ORDER BY set_value DESC, set_n)
QUALIFY place <= 3
