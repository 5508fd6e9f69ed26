SELECT view_id, cleaned.*
FROM saved_views AS filters
JOIN {{cleaned_purchases}} AS cleaned
    ON filters.product_type IN ('All', cleaned.product_type)
    AND filters.price_band IN ('All', cleaned.price_band)
    AND purchase_year BETWEEN year_from AND year_to
