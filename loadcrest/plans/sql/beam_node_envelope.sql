-- The beams' end envelopes gathered at their nodes.
WITH maxima AS (
    SELECT elem_id, max(if(isnan(COLUMNS('^as1.*')), NULL, COLUMNS('^as1.*'))) AS "\0"
    FROM result_rows
    WHERE elem_id IS NOT NULL
    GROUP BY elem_id
), links AS (
    FROM (SELECT DISTINCT * FROM beam_links WHERE node_i <> node_j) LEFT JOIN maxima USING (elem_id)
), ends AS (
    SELECT elem_id, node_i AS node_id, as1ti AS top_steel, as1bi AS bottom_steel FROM links
    UNION ALL
    SELECT elem_id, node_j, as1tj, as1bj FROM links
)
SELECT node_id, count(*) AS link_count, max(top_steel) AS top_max, max(bottom_steel) AS bottom_max,
    max(top_steel) - min(top_steel) AS top_jump,
    first(elem_id ORDER BY top_steel DESC, elem_id) FILTER (top_steel IS NOT NULL) AS top_elem_id
FROM ends
GROUP BY node_id
