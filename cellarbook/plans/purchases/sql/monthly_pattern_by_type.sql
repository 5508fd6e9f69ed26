WITH months AS (
    SELECT product_type, purchase_month, coalesce(sum(exact_price), 0) AS spend
    FROM {{cleaned_purchases}}
    WHERE purchase_date IS NOT NULL
    GROUP BY product_type, purchase_month
),
totals AS (SELECT product_type, sum(spend) AS total FROM months GROUP BY product_type)
SELECT
    product_type,
    purchase_month,
    spend::DOUBLE AS spend,
    CASE WHEN round(total, 2) > 0 THEN spend::DOUBLE / total::DOUBLE END AS share
FROM months
JOIN totals USING (product_type)
