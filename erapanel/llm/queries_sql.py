"""DuckDB reference queries for the text jobs that can be fully expressed in SQL."""

EXACT_DEDUP = r"""
WITH compared AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM compared
"""

NGRAM_JACCARD_JOIN = r"""
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
entries AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(
               generate_series(1, greatest(len(words) - 4, 1)),
               lambda i: concat_ws(
                   ' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
           )) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN entries USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM entries x JOIN entries y USING (shingle)
    WHERE x.doc_id != y.doc_id
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id,
       n AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes
"""
