SELECT
    purchase_date,
    coalesce(sum(exact_price), 0)::DOUBLE AS spend,
    coalesce(sum(sum(exact_price)) OVER (ORDER BY purchase_date), 0)::DOUBLE AS running_spend
FROM {{cleaned_purchases}}
WHERE purchase_date IS NOT NULL
GROUP BY purchase_date
