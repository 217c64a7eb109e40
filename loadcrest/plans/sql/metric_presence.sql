-- Per database and metric, the number of values and of defined elements that have one.
WITH wide AS (
    SELECT DISTINCT elem_id, source_db, table_ord, row_ord,
        if(isnan(COLUMNS('^(as|reinf|crack|sw|ls).*')), NULL,
            COLUMNS('^(as|reinf|crack|sw|ls).*')) AS "\0"
    FROM result_rows
    WHERE elem_id IN (SELECT elem_id FROM element_rows)
)
SELECT source_db, metric,
    list_position([
        'as1ti', 'as1tj', 'as1bi', 'as1bj', 'as2ti', 'as2tj', 'as2bi', 'as2bj', 'asw1i', 'asw1j', 'asw2i', 'asw2j',
        'reinf1', 'reinf2', 'crack1i', 'crack1j', 'crack2i', 'crack2j', 'sw1i', 'sw1j', 'sw2i', 'sw2j',
        'ls1i', 'ls1j', 'ls2i', 'ls2j'], metric)::BIGINT AS metric_no,
    count(reading) AS value_count, count(DISTINCT elem_id) FILTER (reading IS NOT NULL) AS element_count,
    sum(count(reading)) OVER (PARTITION BY metric) > 0 AS in_envelope
FROM wide UNPIVOT INCLUDE NULLS (reading FOR metric IN (COLUMNS('^(as|reinf|crack|sw|ls).*')))
GROUP BY source_db, metric
