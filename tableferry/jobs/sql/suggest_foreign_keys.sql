WITH cells AS (
    SELECT 'region' AS child_table, 'r_regionkey' AS child_column, r_regionkey::BIGINT AS value FROM region
    UNION ALL SELECT 'nation', name, cell FROM nation UNPIVOT (cell FOR name IN (n_nationkey, n_regionkey))
    UNION ALL SELECT 'customer', name, cell FROM customer UNPIVOT (cell FOR name IN (c_custkey, c_nationkey))
    UNION ALL SELECT 'supplier', name, cell FROM supplier UNPIVOT (cell FOR name IN (s_suppkey, s_nationkey))
    UNION ALL SELECT 'part', name, cell FROM part UNPIVOT (cell FOR name IN (p_partkey, p_size))
    UNION ALL SELECT 'orders', name, cell FROM orders UNPIVOT (cell FOR name IN (o_orderkey, o_custkey))
    UNION ALL SELECT 'lineitem', name, cell FROM lineitem
        UNPIVOT (cell FOR name IN (l_orderkey, l_partkey, l_suppkey, l_linenumber))
    UNION ALL SELECT 'events', name, cell FROM events UNPIVOT (cell FOR name IN (event_id, user_id))
), counted AS (
    SELECT *, count(*) AS holders, count(*) OVER own AS distinct_values, sum(count(*)) OVER own AS filled
    FROM cells WHERE value IS NOT NULL GROUP BY child_table, child_column, value
    WINDOW own AS (PARTITION BY child_column)
)
SELECT c.child_table, c.child_column, p.child_table AS parent_table, c.distinct_values AS child_values,
    p.distinct_values AS parent_values, count(*) AS matched_values,
    (max(c.filled) - sum(c.holders))::BIGINT AS orphan_rows
FROM counted c JOIN counted p ON c.value = p.value AND c.child_table <> p.child_table
WHERE p.child_column IN ('r_regionkey', 'n_nationkey', 'c_custkey', 's_suppkey', 'p_partkey', 'o_orderkey')
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) * 100 >= c.distinct_values * 95
