WITH current_files AS (
    SELECT
        member_id,
        first(export_id ORDER BY download_date DESC NULLS LAST, landed_at DESC, export_id DESC) AS export_id
    FROM {{described_files}}
    WHERE status = 'ok'
    GROUP BY member_id
)
SELECT member_id, export_id, product_name, product_code, purchase_date, purchase_price, drink_date
FROM {{export_load}}
JOIN current_files USING (member_id, export_id)
UNION ALL
SELECT member_id, NULL, product_name, product_code, purchase_date, purchase_price, drink_date
FROM purchases
ANTI JOIN current_files USING (member_id)
