-- Distinct rows, databases and elements per solver day.
SELECT written_at::DATE AS written_on, count(*) AS row_count, count(DISTINCT source_db) AS database_count,
    count(DISTINCT elem_id) AS element_count, count(*) FILTER (elem_id IS NULL OR set_n IS NULL) AS keyless_rows
FROM (SELECT DISTINCT * FROM result_rows)
GROUP BY written_on
