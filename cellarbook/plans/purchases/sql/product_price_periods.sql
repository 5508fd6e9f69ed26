WITH days AS (
    SELECT product_code, purchase_date, purchase_price AS price
    FROM {{cleaned_purchases}}
    WHERE product_code <> '' AND purchase_date IS NOT NULL AND purchase_price > 0
    GROUP BY product_code, purchase_date, purchase_price
    QUALIFY row_number() OVER (PARTITION BY product_code, purchase_date ORDER BY count(*) DESC, purchase_price) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product_code ORDER BY purchase_date)
            - row_number() OVER (PARTITION BY product_code, price ORDER BY purchase_date) AS run
    FROM days
),
periods AS (
    SELECT product_code, price, min(purchase_date) AS valid_from, count(*) AS purchase_days
    FROM runs
    GROUP BY product_code, price, run
)
SELECT
    product_code,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    price,
    lag(price) OVER in_order AS previous_price,
    purchase_days
FROM periods
WINDOW in_order AS (PARTITION BY product_code ORDER BY valid_from)
