-- Where ignoring nulls and reading them as 0 give different maxima.
WITH wide AS (
    SELECT elem_id, set_n, if(isnan(COLUMNS('^as.*')), NULL, COLUMNS('^as.*')) AS "\0"
    FROM result_rows
    WHERE elem_id IS NOT NULL
)
SELECT elem_id, reinforcement_type, max(reading) AS envelope_value,
    max(coalesce(reading, 0)) FILTER (set_n IS NOT NULL) AS report_value
FROM wide UNPIVOT INCLUDE NULLS (reading FOR reinforcement_type IN (COLUMNS('^as.*')))
GROUP BY elem_id, reinforcement_type
HAVING envelope_value IS DISTINCT FROM report_value
