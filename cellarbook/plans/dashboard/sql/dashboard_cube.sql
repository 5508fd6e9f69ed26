SELECT
    purchase_year,
    coalesce(cleaned.product_type, 'All') AS product_type,
    coalesce(cleaned.price_band, 'All') AS price_band,
    count(*) AS purchases,
    count(purchase_price) AS priced,
    coalesce(sum(exact_price), 0)::DOUBLE AS spend,
    min(purchase_price) AS min_price,
    max(purchase_price) AS max_price
FROM {{cleaned_purchases}} AS cleaned
WHERE purchase_date IS NOT NULL
GROUP BY purchase_year, CUBE (cleaned.product_type, cleaned.price_band)
HAVING grouping(cleaned.price_band) = 1 OR cleaned.price_band IS NOT NULL
