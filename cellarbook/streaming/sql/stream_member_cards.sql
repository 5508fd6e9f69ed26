SELECT
    member_id,
    count(*) AS purchases,
    coalesce(sum(exact_price), 0)::DOUBLE AS total_spent,
    avg(exact_price)::DOUBLE AS avg_price,
    min(purchase_year) AS first_year,
    max(purchase_year) AS last_year
FROM {{cleaned_purchases}}
GROUP BY member_id
