-- Per target database, its files and their accepted and rejected lines.
WITH split_files AS (
    SELECT folder, file_name, string_split(content, chr(10)) AS texts
    FROM csv_files
    WHERE content IS NOT NULL
), raw_lines AS (
    SELECT folder, file_name, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line FROM split_files
), lines AS (
    SELECT *,
        CASE WHEN line = '' THEN [] ELSE list_transform(
            string_split(regexp_replace(line, ';$', ''), ';'), lambda f: regexp_replace(f, '\r$', '')) END AS fields
    FROM raw_lines
), judged AS (
    SELECT *, len(fields) = first_value(len(fields)) OVER (PARTITION BY folder, file_name ORDER BY line_no) AS fits
    FROM lines
    QUALIFY line_no > 1 AND line <> ''
)
SELECT folder, regexp_extract(file_name, '(?s)^(.*)_([^_]*)\.csv$', 1) AS db_name,
    count(DISTINCT file_name) AS file_count, count(*) FILTER (fits) AS accepted_lines,
    count(*) FILTER (NOT fits) AS rejected_lines
FROM csv_files LEFT JOIN judged USING (folder, file_name)
WHERE suffix(file_name, '.csv') AND contains(file_name, '_')
GROUP BY ALL
