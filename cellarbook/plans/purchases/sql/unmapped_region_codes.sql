SELECT
    cleaned.region_code,
    count(*) AS purchases,
    count(DISTINCT product_code) AS products,
    count(DISTINCT member_id) AS buyers,
    coalesce(sum(exact_price), 0)::DOUBLE AS spend,
    min(label) AS suggested_label
FROM {{cleaned_purchases}} AS cleaned
LEFT JOIN type_labels AS known
    ON known.region_code = translate(cleaned.region_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE cleaned.region_code IS NOT NULL AND cleaned.region_code NOT IN (SELECT region_code FROM type_labels)
GROUP BY cleaned.region_code
