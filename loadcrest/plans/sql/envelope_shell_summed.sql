-- The wide envelope, with each shell's two shear directions summed per row before the maximum.
WITH variants AS (
    SELECT DISTINCT elem_id, elem_type, cs_type, nullif(COLUMNS('.*_grade'), '') AS "\0",
        if(isnan(COLUMNS('^([abht]|reinf_step)[1-4]$')), NULL,
            COLUMNS('^([abht]|reinf_step)[1-4]$')) + 0 AS "\0"
    FROM element_rows
), verified AS (
    SELECT elem_id, min(elem_type) AS elem_type FROM variants GROUP BY elem_id HAVING count(*) = 1
), maxima AS (
    SELECT elem_id, max(if(isnan(COLUMNS('^(as|reinf|crack|sw|ls).*')), NULL,
        COLUMNS('^(as|reinf|crack|sw|ls).*'))) AS "\0",
        max(coalesce(if(isnan(asw1i), NULL, asw1i), 0) + coalesce(if(isnan(asw2i), NULL, asw2i), 0)) AS shear_sum_i,
        max(coalesce(if(isnan(asw1j), NULL, asw1j), 0) + coalesce(if(isnan(asw2j), NULL, asw2j), 0)) AS shear_sum_j
    FROM result_rows
    WHERE elem_id IS NOT NULL
    GROUP BY elem_id
)
SELECT 1::BIGINT AS set_n, elem_id, elem_type,
    maxima.* EXCLUDE (elem_id, shear_sum_i, shear_sum_j) REPLACE (
        if(elem_type = 2, shear_sum_i, asw1i) AS asw1i, if(elem_type = 2, 0, asw2i) AS asw2i,
        if(elem_type = 2, shear_sum_j, asw1j) AS asw1j, if(elem_type = 2, 0, asw2j) AS asw2j)
FROM maxima JOIN verified USING (elem_id)
WHERE elem_type = 2 OR list_count([*COLUMNS('^(as|reinf|crack|sw|ls).*')]) > 0
