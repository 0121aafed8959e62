"""DuckDB SQL that states what some of the queries return, by the plainest method. The tests compare the two."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id = max(doc_id) OVER equal_texts AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal_texts AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[start:start + 4], ' ') FOR start IN range(1, greatest(len(words) - 3, 2))])
               AS shingle
    FROM words
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS left_id, b.doc_id AS right_id
    FROM (shingles JOIN sizes USING (doc_id)) AS a JOIN (shingles JOIN sizes USING (doc_id)) AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT doc_id, right_id FROM reachable JOIN links ON reached_id = left_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""
