-- Each element's first row and the number of its other rows; rows without an id all stay.
SELECT elem_id, elem_type, c_grade, sl_grade, st_grade, cs_type, b1, h1, a1, a2, t1, t2, reinf_step1, reinf_step2,
    a3, a4, source_db, row_ord, if(elem_id IS NULL, 0, count(*) OVER (PARTITION BY elem_id) - 1) AS later_rows
FROM (SELECT DISTINCT * FROM element_rows)
QUALIFY elem_id IS NULL OR row_number() OVER (PARTITION BY elem_id ORDER BY source_db, row_ord) = 1
