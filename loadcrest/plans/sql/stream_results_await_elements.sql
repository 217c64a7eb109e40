-- Each solved element's status and, if it is verified, its area maxima.
WITH variants AS (
    SELECT DISTINCT elem_id, elem_type, cs_type, nullif(COLUMNS('.*_grade'), '') AS "\0",
        if(isnan(COLUMNS('^([abht]|reinf_step)[1-4]$')), NULL,
            COLUMNS('^([abht]|reinf_step)[1-4]$')) + 0 AS "\0"
    FROM element_rows
), verdicts AS (
    SELECT elem_id, if(count(*) = 1, 'verified', 'conflict') AS verdict, min(elem_type) AS defined_type
    FROM variants
    GROUP BY elem_id
), maxima AS (
    SELECT elem_id, max(if(isnan(COLUMNS('^as.*')), NULL, COLUMNS('^as.*'))) AS "\0"
    FROM result_rows
    WHERE elem_id IS NOT NULL
    GROUP BY elem_id
)
SELECT elem_id, coalesce(verdict, 'pending') AS status, if(verdict = 'verified', defined_type, NULL) AS elem_type,
    if(verdict = 'verified', COLUMNS('^as.*'), NULL) AS "\0"
FROM maxima LEFT JOIN verdicts USING (elem_id)
