SELECT
    count(*) AS purchases,
    coalesce(sum(exact_price), 0)::DOUBLE AS total_spent,
    avg(exact_price)::DOUBLE AS avg_price,
    min(purchase_price) AS min_price,
    max(purchase_price) AS max_price,
    min(purchase_date) AS first_date,
    max(purchase_date) AS last_date,
    min(vintage) AS min_vintage,
    max(vintage) AS max_vintage
FROM {{cleaned_purchases}}
