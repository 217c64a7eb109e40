-- The maximum of every metric for each element whose definitions agree.
WITH variants AS (
    SELECT DISTINCT elem_id, elem_type, cs_type, nullif(COLUMNS('.*_grade'), '') AS "\0",
        if(isnan(COLUMNS('^([abht]|reinf_step)[1-4]$')), NULL,
            COLUMNS('^([abht]|reinf_step)[1-4]$')) + 0 AS "\0"
    FROM element_rows
), verified AS (
    SELECT elem_id, min(elem_type) AS elem_type FROM variants GROUP BY elem_id HAVING count(*) = 1
), maxima AS (
    SELECT elem_id, max(if(isnan(COLUMNS('^(as|reinf|crack|sw|ls).*')), NULL,
        COLUMNS('^(as|reinf|crack|sw|ls).*'))) AS "\0"
    FROM result_rows
    WHERE elem_id IS NOT NULL
    GROUP BY elem_id
)
SELECT 1::BIGINT AS set_n, elem_id, elem_type, COLUMNS('^(as|reinf|crack|sw|ls).*')
FROM maxima JOIN verified USING (elem_id)
WHERE elem_type = 2 OR list_count([*COLUMNS('^(as|reinf|crack|sw|ls).*')]) > 0
