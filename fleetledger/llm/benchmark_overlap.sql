WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 13) AS size, array_to_string(words[start : start + 12], ' ') AS words
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS start FROM texts WHERE doc_id IS NULL)
    WHERE len(words) > 0
), places AS (
    SELECT doc_id, size, start, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, size ORDER BY start ROWS BETWEEN 0 PRECEDING AND size - 1 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts),
         (SELECT DISTINCT size FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
          FROM places JOIN windows USING (size, words))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
