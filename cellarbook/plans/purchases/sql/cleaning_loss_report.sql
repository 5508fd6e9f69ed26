WITH raw_lines AS (
    SELECT *, purchase_date AS raw_date, purchase_price AS raw_price, date_trunc('month', loaded_at)::DATE AS load_month
    FROM purchases
),
loads AS (SELECT load_month, count(*) AS loaded FROM raw_lines GROUP BY load_month)
SELECT
    load_month,
    loaded,
    loaded - count(member_id) AS dropped,
    count(member_id) FILTER (coalesce(raw_date, '') = '') AS missing_dates,
    count(member_id) FILTER (raw_date <> '' AND purchase_date IS NULL) AS bad_dates,
    count(member_id) FILTER (coalesce(raw_price, '') = '') AS missing_prices,
    count(member_id) FILTER (raw_price <> '' AND purchase_price IS NULL) AS bad_prices,
    count(member_id) FILTER (purchase_price <= 0) AS unbanded,
    count(member_id) FILTER (region_code IS NULL) AS missing_codes,
    count(member_id) FILTER (vintage IS NULL) AS no_vintage,
    count(member_id) FILTER (drink_start_year IS NULL) AS no_drink_start
FROM loads
LEFT JOIN {{cleaned_lines}} USING (load_month)
GROUP BY load_month, loaded
