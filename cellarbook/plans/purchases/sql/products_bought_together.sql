WITH entries AS (
    SELECT DISTINCT member_id, purchase_date, product_code
    FROM {{cleaned_purchases}}
    WHERE product_code <> '' AND purchase_date IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_code) AS own_baskets FROM entries)
SELECT
    a.product_code AS code_a,
    b.product_code AS code_b,
    count(*) AS baskets,
    a.own_baskets AS baskets_a,
    b.own_baskets AS baskets_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT (member_id, purchase_date)) FROM entries)
        / (a.own_baskets * b.own_baskets) AS lift
FROM counted AS a
JOIN counted AS b USING (member_id, purchase_date)
WHERE a.product_code < b.product_code
GROUP BY a.product_code, b.product_code, a.own_baskets, b.own_baskets
HAVING count(*) >= 3
