WITH coded AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY product_code, product_name) AS with_name,
        count(drink_date) OVER (PARTITION BY product_code, drink_date) AS with_window
    FROM {{cleaned_purchases}}
    WHERE product_code <> ''
)
SELECT
    product_code,
    first(coded.product_name ORDER BY with_name DESC, coded.product_name) AS product_name,
    first(coded.drink_date ORDER BY with_window DESC, coded.drink_date) AS drink_date,
    count(DISTINCT coded.product_name) AS name_count,
    count(*) AS purchases,
    count(DISTINCT member_id) AS buyers,
    min(purchase_date) AS first_date,
    max(purchase_date) AS last_date
FROM coded
GROUP BY product_code
