WITH links AS (
    SELECT 'receipt' AS kind, unnest(receipts) AS link FROM order_records
    UNION ALL
    SELECT 'wine_notes', unnest(wine_notes) FROM order_records
)
SELECT DISTINCT kind, regexp_extract(link, 'orderNumber=WEB-(\d+)', 1) AS order_digits
FROM links
WHERE order_digits <> ''
