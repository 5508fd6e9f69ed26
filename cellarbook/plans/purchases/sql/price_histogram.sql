WITH prices AS (SELECT 0 AS subject, exact_price FROM {{cleaned_purchases}})
SELECT * EXCLUDE (subject) FROM {{binned_prices}}
