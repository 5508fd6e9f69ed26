SELECT
    product_type,
    price_band,
    count(*) AS purchases,
    avg(age_at_purchase) AS avg_age,
    median(age_at_purchase::DOUBLE) AS median_age,
    count(*) FILTER (age_at_purchase < 0) AS negative_ages,
    count(*) FILTER (drink_start_year > purchase_year) AS bought_early
FROM {{cleaned_purchases}}
WHERE price_band IS NOT NULL AND age_at_purchase IS NOT NULL
GROUP BY product_type, price_band
