SELECT request_id, page_no, cleaned.*
FROM (SELECT DISTINCT * FROM member_requests) AS filters
JOIN {{cleaned_purchases}} AS cleaned
    ON filters.member_id = cleaned.member_id
    AND filters.product_type IN ('All', cleaned.product_type)
    AND filters.price_band IN ('All', cleaned.price_band)
    AND purchase_year BETWEEN year_from AND year_to
