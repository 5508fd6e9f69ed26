SELECT
    member_id,
    purchase_date,
    count(*) AS purchases,
    coalesce(sum(exact_price), 0)::DOUBLE AS spend,
    coalesce(sum(sum(exact_price)) OVER by_date, 0)::DOUBLE AS running_spend,
    (purchase_date - lag(purchase_date) OVER by_date)::INT AS days_since_previous
FROM {{cleaned_purchases}}
WHERE purchase_date IS NOT NULL
GROUP BY member_id, purchase_date
WINDOW by_date AS (PARTITION BY member_id ORDER BY purchase_date)
