WITH texts AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, doc_id, encode(coalesce(text, '')) AS bytes
    FROM documents
),
-- A text is cut into overlapping stretches first, so that no window has to carry the whole of it along.
stretches AS (
    SELECT row_no, base, bytes[base + 1 : base + 1199] AS bytes
    FROM (SELECT *, unnest(range(0, octet_length(bytes), 1000)) AS base FROM texts)
),
windows AS (
    SELECT row_no, base + place AS place, bytes[place + 1 : place + 200] AS bytes
    FROM (SELECT *, unnest(range(least(octet_length(bytes), 1000))) AS place FROM stretches)
),
judged AS (
    SELECT row_no, place, bytes[1:1] AS byte, octet_length(bytes) = 200 AND count(*) OVER (PARTITION BY bytes) > 1
        AS repeated
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 199 PRECEDING) AS removed FROM judged
),
outcomes AS (
    SELECT
        row_no,
        count(*) FILTER (removed) AS n_removed,
        count(*) FILTER (removed AND NOT after_removed) AS n_spans,
        unhex(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed)) AS kept
    FROM (SELECT *, lag(removed, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS after_removed FROM covered)
    GROUP BY row_no
)
SELECT
    doc_id,
    octet_length(bytes) AS n_bytes,
    coalesce(n_removed, 0) AS n_removed,
    coalesce(n_spans, 0) AS n_spans,
    sha256(coalesce(kept, ''::BLOB)) AS kept_sha256
FROM texts LEFT JOIN outcomes USING (row_no)
