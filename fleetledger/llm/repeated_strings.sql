WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), bytes AS (
    SELECT doc_id, n_bytes, unnest(range(n_bytes)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte FROM texts
), strings AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)
              AS string
    FROM bytes
), starts AS (
    SELECT doc_id, place, byte, place + 50 <= n_bytes AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeated
    FROM strings
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
           AS after_removed
    FROM starts
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND after_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id, n_bytes
