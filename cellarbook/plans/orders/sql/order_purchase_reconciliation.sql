WITH ordered AS (
    SELECT
        member_id,
        placed_on,
        count(*) AS orders,
        CASE WHEN bool_and(total IS NOT NULL) THEN sum(total) END AS order_total
    FROM {{dated_orders}}
    GROUP BY member_id, placed_on
),
compared AS (
    SELECT ordered.*, count(product_name) AS purchases, round(coalesce(sum(exact_price), 0), 2) AS purchase_total
    FROM ordered
    LEFT JOIN {{cleaned_purchases}} AS cleaned ON cleaned.member_id = ordered.member_id AND purchase_date = placed_on
    GROUP BY ALL
)
SELECT
    * REPLACE (order_total::DOUBLE AS order_total, purchase_total::DOUBLE AS purchase_total),
    CASE
        WHEN purchases = 0 THEN 'no_purchases'
        WHEN order_total IS NULL THEN 'no_total'
        WHEN order_total = purchase_total THEN 'match'
        ELSE 'differs'
    END AS status
FROM compared
