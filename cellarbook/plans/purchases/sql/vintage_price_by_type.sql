SELECT
    product_type,
    vintage,
    count(*) AS purchases,
    avg(exact_price)::DOUBLE AS avg_price,
    median(purchase_price) AS median_price
FROM {{cleaned_purchases}}
WHERE vintage IS NOT NULL
GROUP BY product_type, vintage
