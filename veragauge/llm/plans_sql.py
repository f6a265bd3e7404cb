"""DuckDB reference queries, used by the tests to verify the plans that can be expressed in SQL."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
    WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT CAST(item_id AS VARCHAR) AS item, {_WORDS} AS words FROM benchmark),
    windows AS (
        SELECT DISTINCT item, width, words[start:start + width - 1] AS passage
        FROM (SELECT *, least(len(words), 10) AS width,
                     unnest(range(1, greatest(len(words) - 8, 2))) AS start
              FROM items WHERE len(words) > 0)),
    stretches AS (
        SELECT doc_id, unnest(starts) AS start,
               unnest(list_transform(starts, lambda s: words[s:s + width - 1])) AS passage
        FROM (SELECT *, range(1, len(words) - width + 2) AS starts
              FROM docs, (SELECT DISTINCT width FROM windows))),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS found
        FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS word
              FROM stretches JOIN windows USING (passage))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
           coalesce(len(found), 0) AS n_items,
           sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
           hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""
