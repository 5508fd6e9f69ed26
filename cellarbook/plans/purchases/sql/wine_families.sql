WITH RECURSIVE coded AS (
    SELECT
        product_code,
        trim(regexp_replace(
            translate(product_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', 'abcdefghijklmnopqrstuvwxyz'),
            ' +', ' ', 'g'
        ), ' ') AS stem
    FROM purchases
    WHERE product_name <> '' AND product_code <> ''
),
codes AS (SELECT product_code, count(*) AS purchases FROM coded GROUP BY product_code),
stems AS (SELECT DISTINCT product_code, stem FROM coded WHERE stem <> ''),
links AS (SELECT a.product_code AS source, b.product_code AS target FROM stems AS a JOIN stems AS b USING (stem)),
reachable AS (
    SELECT product_code, product_code AS relative FROM codes
    UNION
    SELECT product_code, target FROM reachable JOIN links ON source = relative
),
families AS (SELECT product_code, min(relative) AS family_code FROM reachable GROUP BY product_code)
SELECT
    product_code,
    family_code,
    count(*) OVER (PARTITION BY family_code) AS family_size,
    sum(purchases) OVER (PARTITION BY family_code)::BIGINT AS family_purchases
FROM families
JOIN codes USING (product_code)
