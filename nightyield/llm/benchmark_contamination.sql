-- The words of each document that repeat a benchmark item, for DuckDB: every window is joined by its words.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT coalesce(item_id::varchar, '') AS item_id, text FROM benchmark
    )
),
places AS MATERIALIZED (
    SELECT number, item_id, place,
        list(word) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT number, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
windows AS (
    SELECT DISTINCT item_id, ahead AS words FROM places WHERE item_id IS NOT NULL AND (len(ahead) = 10 OR place = 1)
),
runs AS (
    SELECT number, place, ahead[1:size] AS words
    FROM places JOIN (SELECT DISTINCT len(words) AS size FROM windows) ON size <= len(ahead)
    WHERE item_id IS NULL
),
hits AS (
    SELECT number, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT number, item_id, unnest(range(place, place + len(words))) AS hit FROM runs JOIN windows USING (words))
    GROUP BY number
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (number)
WHERE item_id IS NULL
