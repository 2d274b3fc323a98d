-- The result of queries.contamination_report in DuckDB SQL, by comparing every window.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS size,
           unnest(list_transform(range(1, len(words) - size + 2),
                                 lambda i: array_to_string(words[i:i + size - 1], ' '))) AS run
    FROM texts
    WHERE is_item AND len(words) > 0
), doc_windows AS (
    SELECT id, unnest(range(1, len(words) - size + 2)) AS place,
           unnest(list_transform(range(1, len(words) - size + 2),
                                 lambda i: array_to_string(words[i:i + size - 1], ' '))) AS run
    FROM texts, (SELECT DISTINCT size FROM item_windows)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + size)) AS word
          FROM doc_windows JOIN item_windows USING (run))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
