"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL SELECT NULL, item_id, false, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 10) AS span
    FROM worded WHERE NOT is_document AND len(words) > 0
), item_windows AS (
    SELECT item_id, span, unnest(list_transform(
        range(1, len(words) - span + 2), lambda i: words[i:i + span - 1])) AS passage
    FROM items
), document_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - span + 2)) AS place, unnest(list_transform(
        range(1, len(words) - span + 2), lambda i: words[i:i + span - 1])) AS passage
    FROM worded, (SELECT DISTINCT span FROM items) WHERE is_document
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + span)) AS word
    FROM document_windows JOIN item_windows USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE is_document
"""
