-- Each part's greatest value per measure and the order line it came from.
WITH cells AS (
    UNPIVOT (
        SELECT l_partkey, l_orderkey, l_linenumber,
            coalesce(if(isnan(COLUMNS('l_(quantity|extendedprice|discount|tax)')), NULL,
                COLUMNS('l_(quantity|extendedprice|discount|tax)')), 0) AS "\0"
        FROM lineitem
        WHERE l_partkey IS NOT NULL AND l_linenumber IS NOT NULL
    ) ON l_quantity, l_extendedprice, l_discount, l_tax INTO NAME measure VALUE reading
)
SELECT l_partkey AS element_id, measure, reading AS max_value, l_orderkey AS source_id,
    l_linenumber::BIGINT AS source_set_n
FROM cells
QUALIFY row_number() OVER (PARTITION BY l_partkey, measure ORDER BY reading DESC, l_orderkey, l_linenumber) = 1
