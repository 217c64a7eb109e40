-- Types that result rows state against their element's first definition.
WITH first_rows AS (
    SELECT * FROM element_rows
    WHERE elem_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY elem_id ORDER BY source_db, row_ord) = 1
)
SELECT elem_id, r.elem_type AS row_type, e.elem_type AS defined_type, count(*) AS row_count,
    min(r.source_db) AS first_db, (r.elem_type = 2) <> coalesce(e.elem_type = 2, false) AS changes_summing
FROM (SELECT DISTINCT * FROM result_rows) r JOIN first_rows e USING (elem_id)
WHERE r.elem_type IS NOT NULL AND r.elem_type IS DISTINCT FROM e.elem_type
GROUP BY elem_id, r.elem_type, e.elem_type
