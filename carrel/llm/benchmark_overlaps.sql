WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), items AS (
    SELECT id AS item_id, words, least(len(words), 10) AS size
    FROM worded WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT item_id, size, unnest(list_transform(range(1, len(words) - size + 2),
        lambda place: array_to_string(words[place:place + size - 1], ' '))) AS passage
    FROM items
), document_words AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded WHERE NOT is_item
), document_windows AS (
    SELECT doc_id, place, array_to_string(ahead[:size], ' ') AS passage, size
    FROM (SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place
              ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead FROM document_words)
    JOIN (SELECT DISTINCT size FROM items) ON size <= len(ahead)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
          FROM document_windows JOIN item_windows USING (passage, size))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
