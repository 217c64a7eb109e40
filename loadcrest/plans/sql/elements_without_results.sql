-- Defined elements that have no area value of 0 or more.
WITH first_rows AS (
    SELECT * FROM element_rows
    WHERE elem_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY elem_id ORDER BY source_db, row_ord) = 1
), readings AS (
    SELECT DISTINCT elem_id, source_db, table_ord, row_ord, if(isnan(COLUMNS('^as.*')), NULL, COLUMNS('^as.*')) AS "\0"
    FROM result_rows
), solved AS (
    SELECT elem_id, count(*) AS result_count, max(greatest(*COLUMNS('^as.*'))) AS best FROM readings GROUP BY elem_id
)
SELECT elem_id, elem_type,
    CASE WHEN result_count IS NULL THEN 'no_rows' WHEN best IS NULL THEN 'no_values' ELSE 'only_negative' END AS reason,
    coalesce(result_count, 0) AS row_count
FROM first_rows LEFT JOIN solved USING (elem_id)
WHERE best IS NULL OR best < 0
