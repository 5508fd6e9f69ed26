-- Every record of the accepted files, well-formed or not. A token is a field and the separator that ends it.
WITH tokenised AS (
    SELECT
        export_id,
        member_id,
        regexp_extract_all(
            regexp_replace(content, '^[^\n]*\n[^\n]*\n?', ''), '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,|\n|$)'
        ) AS tokens
    FROM {{described_files}}
    WHERE status = 'ok'
),
numbered AS (SELECT export_id, member_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS place FROM tokenised),
cut AS (
    SELECT
        *,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY export_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS record_no,
        regexp_full_match(token, '"([^"]|"")*') AS unclosed,
        regexp_extract(regexp_replace(token, '(,|\r?\n)$', ''), '(?s)^(?:"((?:[^"]|"")*)")?(.*)', ['quoted', 'bare'])
            AS parts
    FROM numbered
),
records AS (
    SELECT
        export_id,
        member_id,
        bool_or(unclosed) OR count(*) FILTER (ends_with(token, ',')) >= 5 AS malformed,
        [
            CASE WHEN field NOT IN (
                '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>',
                '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ) THEN field END
            FOR field IN list(concat(replace(parts.quoted, '""', '"'), parts.bare) ORDER BY place)
        ] AS fields
    FROM cut
    GROUP BY export_id, member_id, record_no
    HAVING NOT regexp_full_match(string_agg(token, '' ORDER BY place), '(\r?\n)?')
)
SELECT
    export_id,
    member_id,
    fields[1] AS product_name,
    fields[2] AS product_code,
    fields[3] AS purchase_date,
    fields[4] AS purchase_price,
    fields[5] AS drink_date,
    malformed
FROM records
