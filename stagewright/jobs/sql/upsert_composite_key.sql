-- The line items after those shipped from 2000 on were upserted into the others.
WITH target AS (
    SELECT * FROM lineitem WHERE l_shipdate IS NULL OR l_shipdate < TIMESTAMP '2000-01-01'
),
winners AS (
    SELECT * FROM lineitem
    WHERE l_shipdate >= TIMESTAMP '2000-01-01'
        AND l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY l_shipdate DESC, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST,
            l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST,
            l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST
    ) = 1
)
SELECT *, 'kept' AS outcome FROM target ANTI JOIN winners USING (l_orderkey, l_linenumber)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN target USING (l_orderkey, l_linenumber)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN target USING (l_orderkey, l_linenumber)
