-- One envelope over all rows, which the combined envelopes of the databases must equal.
SELECT elem_id, count(DISTINCT source_db) AS database_count,
    max(if(isnan(COLUMNS('^(as|reinf|crack|sw|ls).*')), NULL,
        COLUMNS('^(as|reinf|crack|sw|ls).*'))) AS "\0",
    max(coalesce(if(isnan(asw1i), NULL, asw1i), 0) + coalesce(if(isnan(asw2i), NULL, asw2i), 0)) AS shear_sum_i,
    max(coalesce(if(isnan(asw1j), NULL, asw1j), 0) + coalesce(if(isnan(asw2j), NULL, asw2j), 0)) AS shear_sum_j
FROM result_rows
WHERE elem_id IS NOT NULL
GROUP BY elem_id
