-- Cleans the relation raw_lines, which the enclosing statement provides. Its other columns pass through.
WITH typed AS (
    SELECT
        * REPLACE (
            CASE WHEN regexp_full_match(purchase_date, '\d{1,2}/\d{1,2}/\d{4}') AND purchase_date NOT LIKE '%/0000'
                THEN try_strptime(purchase_date, '%m/%d/%Y')::DATE
            END AS purchase_date,
            CASE WHEN regexp_full_match(purchase_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(purchase_price AS DOUBLE))
                THEN try_cast(purchase_price AS DOUBLE)
            END AS purchase_price
        ),
        try_cast(regexp_extract(product_name, '\d{4}') AS INT) AS vintage,
        nullif(product_code[:2], '') AS region_code,
        regexp_extract_all(drink_date, '\d{4}')::INT[] AS drink_years
    FROM raw_lines
    WHERE product_name <> ''
)
SELECT
    typed.*,
    try_cast(purchase_price AS DECIMAL(30, 8)) AS exact_price,
    coalesce(label, typed.region_code, 'Other') AS product_type,
    CASE
        WHEN purchase_price > 100 THEN 'Over £100'
        WHEN purchase_price > 50 THEN '£50-100'
        WHEN purchase_price > 20 THEN '£20-50'
        WHEN purchase_price > 10 THEN '£10-20'
        WHEN purchase_price > 0 THEN 'Under £10'
    END AS price_band,
    year(purchase_date)::INT AS purchase_year,
    month(purchase_date)::INT AS purchase_month,
    quarter(purchase_date)::INT AS purchase_quarter,
    CASE WHEN len(drink_years) >= 2 THEN drink_years[1] END AS drink_start_year,
    (year(purchase_date) - vintage)::INT AS age_at_purchase
FROM typed
LEFT JOIN type_labels ON type_labels.region_code = typed.region_code
