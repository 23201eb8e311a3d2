WITH RECURSIVE placed AS (
    SELECT merchant_id, coalesce(parent_id, merchant_id) = merchant_id AS rooted, merchant_id AS root_id, 0 AS level
    FROM merchants
    WHERE coalesce(parent_id, merchant_id) = merchant_id OR parent_id NOT IN (SELECT merchant_id FROM merchants)
    UNION ALL
    SELECT m.merchant_id, rooted, root_id, level + 1
    FROM placed JOIN merchants m ON m.parent_id = placed.merchant_id AND m.parent_id <> m.merchant_id
), ancestors AS (
    SELECT merchant_id, parent_id AS ancestor FROM merchants ANTI JOIN placed USING (merchant_id)
    UNION SELECT a.merchant_id, m.parent_id FROM ancestors a JOIN merchants m ON m.merchant_id = a.ancestor
)
SELECT merchant_id, if(rooted, 'ordered', 'orphaned') AS placement, if(rooted, root_id, NULL) AS root_id,
    if(rooted, level, NULL) AS insert_level
FROM placed
UNION ALL
SELECT merchant_id, if(bool_or(ancestor = merchant_id), 'on_cycle', 'behind_cycle'), NULL, NULL FROM ancestors
GROUP BY 1
