SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY purchase_date DESC, product_code NULLS LAST, product_name, purchase_price NULLS LAST
    )::INT AS row_no,
    product_name, product_code, purchase_date, purchase_price, product_type, vintage, region_code
FROM {{request_purchases}}
QUALIFY (row_no - 1) // 10 = page_no
