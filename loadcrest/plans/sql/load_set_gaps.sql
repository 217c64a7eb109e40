-- Elements that lack load sets which their table has for other elements.
WITH solved AS (
    SELECT source_db, source_table, elem_id, list(DISTINCT set_n) AS own_sets
    FROM result_rows
    WHERE elem_id IS NOT NULL AND set_n IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT source_db, source_table, list_distinct(flatten(list(own_sets))) AS table_sets FROM solved GROUP BY ALL
), gaps AS (
    SELECT *, list_filter(table_sets, lambda s: NOT list_contains(own_sets, s)) AS lacking
    FROM solved JOIN expected USING (source_db, source_table)
)
SELECT source_db, source_table, elem_id, len(table_sets) AS expected_sets, len(lacking) AS missing_sets,
    list_min(lacking) AS first_missing_set
FROM gaps
WHERE len(lacking) > 0
