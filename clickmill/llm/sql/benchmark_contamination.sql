WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_starts AS (
    SELECT id, words, least(len(words), 10) AS size, unnest(range(1, len(words) - size + 2)) AS place
    FROM split WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT DISTINCT id, array_to_string(words[place : place + size - 1], ' ') AS phrase FROM item_starts
), document_words AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE NOT is_item
), document_runs AS (
    SELECT id, place,
           list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM document_words
), document_windows AS (
    SELECT id, place, size, array_to_string(run[1 : size], ' ') AS phrase
    FROM document_runs JOIN (SELECT DISTINCT size FROM item_starts) ON size <= len(run)
), hits AS (
    SELECT found.id, CAST(item.id AS VARCHAR) AS item_id, unnest(range(place, place + size)) AS word_no
    FROM document_windows AS found JOIN item_windows AS item USING (phrase)
)
SELECT id AS doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT word_no) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word_no) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
