WITH prices AS (SELECT member_id AS subject, exact_price FROM {{cleaned_purchases}})
SELECT subject AS member_id, * EXCLUDE (subject) FROM {{binned_prices}}
