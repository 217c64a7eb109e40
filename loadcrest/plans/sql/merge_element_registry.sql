-- Each element's registry entry after the rows from March on were merged in, and what they did to it.
WITH compared AS (
    SELECT DISTINCT elem_id, source_db, row_ord, written_at >= TIMESTAMP '2024-03-01' AS in_batch,
        elem_type, cs_type, nullif(COLUMNS('.*_grade'), '') AS "\0",
        if(isnan(COLUMNS('^([abht]|reinf_step)[1-4]$')), NULL,
            COLUMNS('^([abht]|reinf_step)[1-4]$')) + 0 AS "\0"
    FROM element_rows
    WHERE elem_id IS NOT NULL
), judged AS (
    SELECT elem_id, in_batch,
        (elem_type, c_grade, sl_grade, st_grade, cs_type, b1, h1, a1, a2, t1, t2, reinf_step1, reinf_step2, a3, a4)
            AS variant,
        variant IS DISTINCT FROM first_value(variant) OVER (
            PARTITION BY elem_id ORDER BY in_batch, source_db, row_ord) AS differs
    FROM compared
), outcomes AS (
    SELECT elem_id, count(*) FILTER (in_batch AND differs) AS refused_rows,
        CASE WHEN refused_rows > 0 THEN 'conflict' WHEN bool_and(in_batch) THEN 'inserted'
            WHEN bool_or(in_batch) THEN 'confirmed' ELSE 'untouched' END AS outcome
    FROM judged
    GROUP BY elem_id
)
SELECT elem_id, elem_type, c_grade, sl_grade, st_grade, cs_type, b1, h1, a1, a2, t1, t2, reinf_step1, reinf_step2,
    a3, a4, source_db, refused_rows, outcome
FROM element_rows JOIN outcomes USING (elem_id)
QUALIFY row_number() OVER (
    PARTITION BY elem_id ORDER BY written_at >= TIMESTAMP '2024-03-01', source_db, row_ord) = 1
