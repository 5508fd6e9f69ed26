WITH cleaned AS (SELECT *, count(*) OVER (PARTITION BY member_id, product_type) AS of_type FROM {{cleaned_purchases}})
SELECT
    member_id,
    count(*) AS purchases,
    coalesce(sum(exact_price), 0)::DOUBLE AS total_spent,
    avg(exact_price)::DOUBLE AS avg_price,
    min(purchase_price) AS min_price,
    max(purchase_price) AS max_price,
    min(purchase_date) AS first_date,
    max(purchase_date) AS last_date,
    min(vintage) AS min_vintage,
    max(vintage) AS max_vintage,
    count(DISTINCT purchase_date) AS purchase_days,
    first(product_type ORDER BY of_type DESC, product_type) AS top_type
FROM cleaned
GROUP BY member_id
