SELECT record_id, member_id, wine_links, placed_on, total
FROM order_records
JOIN {{order_typed_values}} USING (record_id)
QUALIFY row_number() OVER (PARTITION BY member_id, url ORDER BY scraped_at DESC, record_id DESC) = 1
    AND placed_on IS NOT NULL
