SELECT view_id, product_name, product_code, purchase_date, purchase_price, product_type, vintage, region_code
FROM {{view_purchases}}
