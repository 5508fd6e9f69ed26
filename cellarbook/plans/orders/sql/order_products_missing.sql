WITH links AS (SELECT record_id, member_id, placed_on, unnest(wine_links) AS link FROM {{dated_orders}}),
ordered AS (
    SELECT DISTINCT
        record_id,
        translate(
            regexp_extract(link, '(?s).*/product/(.*)', 1), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS product_code,
        member_id,
        placed_on
    FROM links
),
bought AS (
    SELECT
        member_id,
        translate(product_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS product_code,
        product_name,
        purchase_date
    FROM {{cleaned_purchases}}
)
SELECT record_id, product_code, member_id, placed_on, count(product_name) > 0 AS bought_otherwise
FROM ordered
LEFT JOIN bought USING (member_id, product_code)
WHERE product_code <> ''
GROUP BY record_id, product_code, member_id, placed_on
HAVING count(*) FILTER (purchase_date = placed_on) = 0
