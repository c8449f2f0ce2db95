-- Each document's words inside windows of benchmark items, by joining all windows of both sides.
WITH texts AS (
    SELECT side, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents UNION ALL SELECT 'item', * FROM benchmark)
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, words[place:place + 9] AS passage
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM texts WHERE side = 'item')
    WHERE len(words) > 0
), stretches AS (
    SELECT id, unnest([{'place': place, 'passage': words[place:place + width - 1]}
                       FOR place IN generate_series(1, len(words) - width + 1)], max_depth := 2)
    FROM texts, (SELECT DISTINCT len(passage) AS width FROM windows)
    WHERE side = 'document'
), hits AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT id, item_id, unnest(range(place, place + len(passage))) AS word_no
        FROM stretches
        JOIN windows USING (passage)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts
LEFT JOIN hits USING (id)
WHERE side = 'document'
