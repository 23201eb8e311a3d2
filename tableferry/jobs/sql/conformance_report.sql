SELECT 'customer' AS table_name, 'not_null' AS kind, 'c_name' AS column_list, count(*) AS violations
FROM customer WHERE c_name IS NULL
UNION ALL SELECT 'orders', 'not_null', 'o_custkey', count(*) FROM orders WHERE o_custkey IS NULL
UNION ALL SELECT 'lineitem', 'not_null', 'l_partkey', count(*) FROM lineitem WHERE l_partkey IS NULL
UNION ALL SELECT 'orders', 'enum', 'o_orderpriority', count(*) FROM orders
    WHERE o_orderpriority NOT IN ('1-URGENT', '2-HIGH', '3-MEDIUM')
UNION ALL SELECT 'orders', 'fit', 'o_totalprice', count(*) FROM orders WHERE isnan(o_totalprice)
    OR abs(o_totalprice) >= 100000
UNION ALL SELECT 'customer', 'fit', 'c_name', count(*) FROM customer WHERE length(c_name) > 25
UNION ALL SELECT 'customer', 'primary_key', 'c_custkey', count(*)
    FROM (FROM customer QUALIFY c_custkey IS NULL OR count(*) OVER (PARTITION BY c_custkey) > 1)
UNION ALL SELECT 'orders', 'primary_key', 'o_orderkey', count(*)
    FROM (FROM orders QUALIFY o_orderkey IS NULL OR count(*) OVER (PARTITION BY o_orderkey) > 1)
UNION ALL SELECT 'lineitem', 'primary_key', 'l_orderkey,l_linenumber', count(*) FROM (
    FROM lineitem QUALIFY l_orderkey IS NULL OR l_linenumber IS NULL
        OR count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1
)
UNION ALL SELECT 'orders', 'foreign_key', 'o_custkey', count(o_custkey) FROM orders ANTI JOIN customer
    ON o_custkey = c_custkey
UNION ALL SELECT 'lineitem', 'foreign_key', 'l_orderkey', count(l_orderkey) FROM lineitem ANTI JOIN orders
    ON l_orderkey = o_orderkey
