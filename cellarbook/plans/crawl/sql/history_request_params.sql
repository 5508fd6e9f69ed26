WITH queries AS (
    SELECT DISTINCT fetch_id, string_split(regexp_extract(split_part(url, '#', 1), '(?s)\?(.*)', 1), '&') AS pairs
    FROM crawled_pages
    WHERE contains(url, '/my-account/order-history/')
),
texts AS (
    SELECT
        fetch_id,
        [pair[6:] FOR pair IN pairs IF starts_with(pair, 'page=')][1] AS page_no,
        [pair[8:] FOR pair IN pairs IF starts_with(pair, 'months=')][1] AS months,
        [pair[10:] FOR pair IN pairs IF starts_with(pair, 'epmonths=')][1] AS ep_months,
        [lower(pair[13:]) FOR pair IN pairs IF starts_with(pair, 'isEnPrimeur=')][1] AS is_en_primeur
    FROM queries
)
SELECT
    fetch_id,
    CASE WHEN regexp_full_match(page_no, '\d{1,9}') THEN page_no::INT END AS page_no,
    CASE WHEN regexp_full_match(months, '\d{1,9}') THEN months::INT END AS months,
    CASE WHEN regexp_full_match(ep_months, '\d{1,9}') THEN ep_months::INT END AS ep_months,
    CASE is_en_primeur WHEN 'true' THEN true WHEN 'false' THEN false END AS is_en_primeur
FROM texts
