-- Longitudinal steel demand per type and grade, per type, and overall.
WITH first_rows AS (
    SELECT * FROM element_rows
    WHERE elem_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY elem_id ORDER BY source_db, row_ord) = 1
), maxima AS (
    SELECT elem_id, max(if(isnan(COLUMNS('^as[12].*')), NULL, COLUMNS('^as[12].*'))) AS "\0"
    FROM result_rows
    WHERE elem_id IS NOT NULL
    GROUP BY elem_id
), demands AS (
    SELECT elem_id, elem_type, coalesce(c_grade, '') AS c_grade, greatest(*COLUMNS('^as[12].*')) AS demand
    FROM maxima JOIN first_rows USING (elem_id)
), grains AS (
    SELECT 'grade' AS grain, elem_type, c_grade, elem_id, demand FROM demands
    UNION ALL SELECT 'type', elem_type, NULL, elem_id, demand FROM demands
    UNION ALL SELECT 'all', NULL, NULL, elem_id, demand FROM demands
)
SELECT grain, elem_type, c_grade, count(*) AS element_count, avg(demand) AS mean_demand,
    max(demand) AS max_demand, first(elem_id ORDER BY demand DESC, elem_id) AS governing_elem_id
FROM grains
WHERE demand IS NOT NULL
GROUP BY grain, elem_type, c_grade
