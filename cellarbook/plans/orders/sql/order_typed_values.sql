SELECT
    record_id,
    order_date,
    order_total,
    CASE
        WHEN contains(order_date, '0000') THEN NULL
        WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') THEN try_cast(order_date AS DATE)
        WHEN regexp_full_match(order_date, '\d\d? [A-Z][a-z]+ \d{4}') THEN try_strptime(order_date, '%d %B %Y')::DATE
    END AS placed_on,
    CASE WHEN regexp_full_match(replace(order_total, ',', ''), '-?£\d{1,12}(\.\d\d)?')
        THEN translate(order_total, '£,', '')::DECIMAL(18, 2)
    END AS total
FROM order_records
