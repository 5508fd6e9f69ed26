SELECT
    purchase_date,
    product_type,
    count(*) AS purchases,
    coalesce(sum(exact_price), 0)::DOUBLE AS spend,
    max(loaded_at) AS last_loaded_at
FROM {{cleaned_purchases}}
WHERE purchase_date IS NOT NULL
GROUP BY purchase_date, product_type
