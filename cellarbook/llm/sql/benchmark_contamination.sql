WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT item_id::VARCHAR AS item_id, text FROM benchmark
    )
),
items AS (SELECT item_id, words, least(len(words), 10) AS width FROM texts WHERE row_no IS NULL AND len(words) > 0),
windows AS (
    SELECT item_id, width, words[place : place + width - 1] AS run
    FROM (SELECT *, unnest(generate_series(1, len(words) - width + 1)) AS place FROM items)
),
places AS (
    SELECT row_no, place, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
        AS ahead
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts WHERE row_no IS NOT NULL)
),
runs AS (
    SELECT row_no, place, width, ahead[:width] AS run
    FROM places JOIN (SELECT DISTINCT width FROM items) ON width <= len(ahead)
),
hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT row_no, item_id, unnest(range(place, place + width)) AS hit FROM runs JOIN windows USING (width, run))
    GROUP BY row_no
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE row_no IS NOT NULL
