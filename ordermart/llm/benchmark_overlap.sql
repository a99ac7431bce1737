-- Every window of every item, compared with the words at every place of every document.
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL
    SELECT item_id, true, text FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, words[start : start + 9] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS start FROM split WHERE is_item AND len(words) > 0)
), places AS (
    SELECT doc_id, place, word,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE NOT is_item)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit
        FROM places, (SELECT DISTINCT len(phrase) AS size FROM windows), windows
        WHERE ahead[1 : size] = phrase
    )
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
