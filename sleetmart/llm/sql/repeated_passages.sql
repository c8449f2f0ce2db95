-- Each document's bytes inside 200-byte strings that occur twice, by counting every such string. Bytes are in hex.
WITH bytes AS (
    SELECT doc_id, unnest([{'place': place, 'passage': substring(digits, 2 * place + 1, 400)}
                           FOR place IN range(len(digits) // 2)], max_depth := 2)
    FROM (SELECT doc_id, hex(text) AS digits FROM documents)
), counted AS (
    SELECT doc_id, place, passage[:2] AS byte,
           len(passage) = 400 AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM bytes
), judged AS (
    SELECT *, bool_or(repeats) OVER (in_order ROWS 199 PRECEDING) AS removed,
           bool_or(repeats) OVER (in_order ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM counted
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(place) FILTER (removed) AS n_removed,
       count(place) FILTER (removed AND follows_removed IS NOT true) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
