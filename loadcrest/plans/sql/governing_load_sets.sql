-- Load sets ranked by the number of positive maxima that they supply.
WITH cells AS (
    UNPIVOT (
        SELECT elem_id, set_n, source_db, source_table, table_ord, row_ord,
            if(isnan(COLUMNS('^as.*')), NULL, COLUMNS('^as.*')) AS "\0"
        FROM result_rows
        WHERE elem_id IS NOT NULL AND set_n IS NOT NULL
    ) ON COLUMNS('^as.*') INTO NAME reinforcement_type VALUE reading
), governing AS (
    SELECT elem_id AS element_id, reinforcement_type, reading AS max_value, source_db, source_table,
        set_n AS source_set_n
    FROM cells
    WHERE reading > 0
    QUALIFY row_number() OVER (
        PARTITION BY elem_id, reinforcement_type ORDER BY reading DESC, source_db, table_ord, row_ord) = 1
)
SELECT reinforcement_type, source_set_n AS set_n, count(*) AS element_count,
    count(*) / sum(count(*)) OVER (PARTITION BY reinforcement_type) AS share, max(max_value) AS max_value,
    row_number() OVER (PARTITION BY reinforcement_type ORDER BY count(*) DESC, source_set_n) AS place
FROM governing
GROUP BY reinforcement_type, source_set_n
