-- Per database, the maxima that it reaches alone or with others.
WITH cells AS (
    UNPIVOT (
        SELECT elem_id, set_n, source_db, source_table, table_ord, row_ord,
            if(isnan(COLUMNS('^as.*')), NULL, COLUMNS('^as.*')) AS "\0"
        FROM result_rows
        WHERE elem_id IS NOT NULL
    ) ON COLUMNS('^as.*') INTO NAME reinforcement_type VALUE reading
), offers AS (
    SELECT source_db, max(reading) AS best, max(max(reading)) OVER (
        PARTITION BY elem_id, reinforcement_type
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS rival
    FROM cells
    GROUP BY source_db, elem_id, reinforcement_type
)
SELECT source_db, count(best) AS targets, count(best) FILTER (rival IS NULL OR best > rival) AS sole_maxima,
    count(*) FILTER (best = rival) AS shared_maxima, max(best - rival) FILTER (best > rival) AS largest_drop,
    sole_maxima = 0 AS removable
FROM (SELECT DISTINCT source_db FROM result_rows) LEFT JOIN offers USING (source_db)
GROUP BY source_db
