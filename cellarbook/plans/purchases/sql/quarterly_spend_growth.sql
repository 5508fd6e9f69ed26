WITH quarters AS (
    SELECT
        product_type,
        purchase_year,
        purchase_quarter,
        count(DISTINCT member_id) AS buyers,
        coalesce(sum(exact_price), 0) AS spend
    FROM {{cleaned_purchases}}
    WHERE purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    later.* REPLACE (later.spend::DOUBLE AS spend),
    earlier.spend::DOUBLE AS prior_spend,
    CASE WHEN round(earlier.spend, 2) > 0 THEN later.spend::DOUBLE / earlier.spend::DOUBLE END AS spend_ratio
FROM quarters AS later
LEFT JOIN quarters AS earlier
    ON earlier.product_type = later.product_type
    AND earlier.purchase_quarter = later.purchase_quarter
    AND earlier.purchase_year = later.purchase_year - 1
