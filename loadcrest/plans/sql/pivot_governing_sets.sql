-- Per element, each area column's maximum beside the load set that holds it.
WITH readings AS (
    SELECT elem_id, set_n, (source_db, table_ord, row_ord) AS place,
        coalesce(if(isnan(COLUMNS('^as.*')), NULL, COLUMNS('^as.*')), 0) AS "\0"
    FROM result_rows
    WHERE elem_id IS NOT NULL AND set_n IS NOT NULL
)
SELECT elem_id,
    max(as1ti) AS as1ti, first(set_n ORDER BY as1ti DESC, place) AS as1ti_set,
    max(as1tj) AS as1tj, first(set_n ORDER BY as1tj DESC, place) AS as1tj_set,
    max(as1bi) AS as1bi, first(set_n ORDER BY as1bi DESC, place) AS as1bi_set,
    max(as1bj) AS as1bj, first(set_n ORDER BY as1bj DESC, place) AS as1bj_set,
    max(as2ti) AS as2ti, first(set_n ORDER BY as2ti DESC, place) AS as2ti_set,
    max(as2tj) AS as2tj, first(set_n ORDER BY as2tj DESC, place) AS as2tj_set,
    max(as2bi) AS as2bi, first(set_n ORDER BY as2bi DESC, place) AS as2bi_set,
    max(as2bj) AS as2bj, first(set_n ORDER BY as2bj DESC, place) AS as2bj_set,
    max(asw1i) AS asw1i, first(set_n ORDER BY asw1i DESC, place) AS asw1i_set,
    max(asw1j) AS asw1j, first(set_n ORDER BY asw1j DESC, place) AS asw1j_set,
    max(asw2i) AS asw2i, first(set_n ORDER BY asw2i DESC, place) AS asw2i_set,
    max(asw2j) AS asw2j, first(set_n ORDER BY asw2j DESC, place) AS asw2j_set
FROM readings
GROUP BY elem_id
