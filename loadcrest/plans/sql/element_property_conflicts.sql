-- Every property with more than one value among an element's rows.
WITH compared AS (
    SELECT DISTINCT elem_id, source_db, row_ord, elem_type, cs_type, nullif(COLUMNS('.*_grade'), '') AS "\0",
        if(isnan(COLUMNS('^([abht]|reinf_step)[1-4]$')), NULL,
            COLUMNS('^([abht]|reinf_step)[1-4]$')) + 0 AS "\0"
    FROM element_rows
    WHERE elem_id IS NOT NULL
), cells AS (
    SELECT *, value IS DISTINCT FROM first_value(value) OVER (
        PARTITION BY elem_id, property_name ORDER BY source_db, row_ord) AS differs
    FROM (SELECT elem_id, source_db, row_ord, COLUMNS(* EXCLUDE (elem_id, source_db, row_ord))::VARCHAR FROM compared)
    UNPIVOT INCLUDE NULLS (value FOR property_name IN (COLUMNS(* EXCLUDE (elem_id, source_db, row_ord))))
)
SELECT elem_id, property_name, count(DISTINCT [value]) AS value_count, min(source_db) AS first_db,
    count(*) FILTER (differs) AS differing_rows, min(source_db) FILTER (differs) AS differing_db
FROM cells
GROUP BY elem_id, property_name
HAVING value_count > 1
