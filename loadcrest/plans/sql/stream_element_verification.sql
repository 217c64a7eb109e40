-- Per element, the number of distinct definitions and of databases.
WITH variants AS (
    SELECT DISTINCT elem_id, elem_type, cs_type, nullif(COLUMNS('.*_grade'), '') AS "\0",
        if(isnan(COLUMNS('^([abht]|reinf_step)[1-4]$')), NULL,
            COLUMNS('^([abht]|reinf_step)[1-4]$')) + 0 AS "\0"
    FROM element_rows
), counted AS (
    SELECT elem_id, count(*) AS variant_count FROM variants GROUP BY elem_id
)
SELECT elem_id, variant_count, count(DISTINCT source_db) AS database_count,
    if(variant_count = 1, 'verified', 'conflict') AS status
FROM element_rows JOIN counted USING (elem_id)
GROUP BY elem_id, variant_count
