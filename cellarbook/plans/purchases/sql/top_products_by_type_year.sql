SELECT
    product_type,
    purchase_year,
    row_number() OVER (PARTITION BY product_type, purchase_year ORDER BY count(*) DESC, product_code)::INT AS position,
    product_code,
    count(*) AS purchases,
    count(DISTINCT member_id) AS buyers,
    coalesce(sum(exact_price), 0)::DOUBLE AS spend
FROM {{cleaned_purchases}}
WHERE purchase_date IS NOT NULL AND product_code <> ''
GROUP BY product_type, purchase_year, product_code
QUALIFY position <= 10
