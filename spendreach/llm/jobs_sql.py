"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_TOKENIZE_SQL = r"""coalesce(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_TOKENIZE_SQL} AS words FROM documents),
items AS (SELECT item_id, {_TOKENIZE_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM items WHERE width > 0),
phrases AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM items WHERE width > 0)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit_words, list_sort(list(DISTINCT item_id)) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
        FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
