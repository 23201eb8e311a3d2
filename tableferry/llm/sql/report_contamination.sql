-- Every window of every item, tried at every place of every document.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark)),
words AS (
    SELECT number, is_item, item_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
runs AS MATERIALIZED (
    SELECT number, is_item, item_id, place, size, string_agg(word, ' ') OVER (
        PARTITION BY number, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS run
    FROM words JOIN (SELECT DISTINCT least(n_words, 13) AS size FROM words WHERE is_item) ON size <= n_words
    WHERE NOT is_item OR size = least(n_words, 13)
    QUALIFY place + size - 1 <= n_words),
hits AS (
    SELECT number, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT found.number, sought.item_id, unnest(range(found.place, found.place + found.size)) AS hit
          FROM runs found JOIN runs sought USING (run) WHERE sought.is_item AND NOT found.is_item)
    GROUP BY number)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (number)
WHERE NOT is_item
