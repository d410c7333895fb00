"""Independent DuckDB reference implementations of the corpus queries with the same names."""

EXACT_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER copies AS keep_id, count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER copies = 1 AS kept, sha256(body) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY body ORDER BY size DESC, doc_id NULLS LAST)
"""
