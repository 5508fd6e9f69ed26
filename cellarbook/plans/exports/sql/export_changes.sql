WITH successive AS (
    SELECT
        export_id,
        lag(export_id) OVER (PARTITION BY member_id ORDER BY download_date NULLS FIRST, landed_at, export_id)
            AS previous_export_id
    FROM {{described_files}}
    WHERE status = 'ok'
    QUALIFY previous_export_id IS NOT NULL
)
SELECT
    successive.export_id,
    previous_export_id,
    product_name, product_code, purchase_date, purchase_price, drink_date,
    count(*) FILTER (loaded.export_id = previous_export_id) AS copies_before,
    count(*) FILTER (loaded.export_id = successive.export_id) AS copies_after
FROM successive
JOIN {{export_load}} AS loaded ON loaded.export_id IN (successive.export_id, previous_export_id)
GROUP BY ALL
HAVING copies_before <> copies_after
