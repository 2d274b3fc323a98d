-- The result of queries.near_duplicate_groups in DuckDB SQL, from all pairs that share a shingle.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(words) - 1, 2)),
                                 lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])))
               AS shingle
    FROM texts
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, min(other) = doc_id AS kept
FROM reached
GROUP BY doc_id
