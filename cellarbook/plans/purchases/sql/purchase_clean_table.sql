SELECT
    member_id, product_name, product_code, purchase_date, purchase_price, drink_date, vintage, region_code,
    product_type, price_band, purchase_year, purchase_month, purchase_quarter, drink_start_year, age_at_purchase
FROM {{cleaned_purchases}}
