"""DuckDB SQL reference implementations of two corpus queries, over the same tables."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

_WORDS_EXPR = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_WORDS_EXPR} AS words, least(len(words), 10) AS size
    FROM benchmark WHERE len(words) > 0
),
windows AS (
    SELECT item, size, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
           AS passage
    FROM items
),
passages AS (
    SELECT row_no, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM docs, (SELECT DISTINCT size FROM items)
),
hits AS (
    SELECT row_no, item, unnest(range(place, place + size)) AS word FROM passages JOIN windows USING (size, passage)
)
SELECT doc_id,
       n_words,
       count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
"""
