-- The maximum of every metric for each defined element that has a value.
WITH first_rows AS (
    SELECT * FROM element_rows
    WHERE elem_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY elem_id ORDER BY source_db, row_ord) = 1
), maxima AS (
    SELECT elem_id, max(if(isnan(COLUMNS('^(as|reinf|crack|sw|ls).*')), NULL,
        COLUMNS('^(as|reinf|crack|sw|ls).*'))) AS "\0"
    FROM result_rows
    WHERE elem_id IS NOT NULL
    GROUP BY elem_id
)
SELECT 1::BIGINT AS set_n, elem_id, elem_type, COLUMNS('^(as|reinf|crack|sw|ls).*')
FROM maxima JOIN (SELECT elem_id, elem_type FROM first_rows) USING (elem_id)
WHERE list_count([*COLUMNS('^(as|reinf|crack|sw|ls).*')]) > 0
