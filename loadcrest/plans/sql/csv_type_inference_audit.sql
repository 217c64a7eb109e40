-- Each column's type as line 2 suggests it, against the types of all its fields.
WITH split_files AS (
    SELECT folder, file_name, string_split(content, chr(10)) AS texts
    FROM csv_files
    WHERE suffix(file_name, '.csv') AND contains(file_name, '_')
        AND NOT suffix(file_name, '_Elements.csv') AND NOT suffix(file_name, '_Enveloped Reinforcement.csv')
), raw_lines AS (
    SELECT folder, file_name, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line FROM split_files
), lines AS (
    SELECT *,
        CASE WHEN line = '' THEN [] ELSE list_transform(
            string_split(regexp_replace(line, ';$', ''), ';'), lambda f: regexp_replace(f, '\r$', '')) END AS fields
    FROM raw_lines
), header_fields AS (
    SELECT folder, file_name, fields AS header, generate_subscripts(fields, 1) AS column_no,
        unnest(fields) AS column_name
    FROM lines
    WHERE line_no = 1
), declared AS (
    SELECT h.*, s.fields[column_no] AS first_value,
        CASE WHEN first_value <> '' AND regexp_full_match(first_value, '-?[0-9]*') THEN 'INTEGER'
            WHEN regexp_full_match(first_value, '-?[0-9]*[.,][0-9]*') THEN 'REAL' ELSE 'TEXT' END AS declared_type
    FROM header_fields h
    LEFT JOIN (FROM lines WHERE line_no = 2) s USING (folder, file_name)
), typed AS (
    SELECT folder, file_name, column_no, fields[column_no] AS field,
        CASE WHEN field <> '' AND regexp_full_match(field, '-?[0-9]*') THEN 'INTEGER'
            WHEN regexp_full_match(field, '-?[0-9]*[.,][0-9]*') THEN 'REAL' ELSE 'TEXT' END AS kind
    FROM declared JOIN lines USING (folder, file_name)
    WHERE line_no > 1 AND len(fields) = len(header) AND field <> ''
)
SELECT folder, file_name, column_no, column_name, declared_type, max(kind) AS needed_type,
    count(*) FILTER (kind = 'INTEGER') AS integer_fields, count(*) FILTER (kind = 'REAL') AS real_fields,
    count(*) FILTER (kind = 'TEXT') AS text_fields
FROM declared LEFT JOIN typed USING (folder, file_name, column_no)
GROUP BY ALL
