WITH names AS (
    SELECT unnest(['product_name', 'product_code', 'purchase_date', 'purchase_price', 'drink_date']) AS column_name
),
cells AS (
    SELECT
        member_id,
        unnest(['product_name', 'product_code', 'purchase_date', 'purchase_price', 'drink_date']) AS column_name,
        unnest([product_name, product_code, purchase_date, purchase_price, drink_date]) AS cell
    FROM purchases
)
SELECT
    column_name,
    count(member_id) AS row_count,
    count(member_id) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INT AS max_length
FROM names
LEFT JOIN cells USING (column_name)
GROUP BY column_name
