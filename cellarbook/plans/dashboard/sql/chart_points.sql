-- Charts the relation selected (view_id and cleaned purchases), which the enclosing statement provides.
WITH prices AS (SELECT view_id AS subject, exact_price FROM selected)
SELECT view_id, 'timeline' AS chart, purchase_date::VARCHAR AS item, coalesce(sum(exact_price), 0)::DOUBLE AS value
FROM selected
GROUP BY view_id, purchase_date
UNION ALL
SELECT view_id, 'types', product_type, count(*) FROM selected GROUP BY view_id, product_type
UNION ALL
SELECT subject, 'prices', printf('%.2f', bin_start), purchases FROM {{binned_prices}}
UNION ALL
SELECT view_id, 'regions', region_code, count(*)
FROM selected
WHERE region_code IS NOT NULL
GROUP BY view_id, region_code
QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY count(*) DESC, region_code) <= 10
UNION ALL
SELECT view_id, 'vintages', vintage::VARCHAR, avg(exact_price)::DOUBLE
FROM selected
WHERE vintage IS NOT NULL
GROUP BY view_id, vintage
UNION ALL
SELECT view_id, 'months', purchase_month::VARCHAR, coalesce(sum(exact_price), 0)::DOUBLE
FROM selected
GROUP BY view_id, purchase_month
