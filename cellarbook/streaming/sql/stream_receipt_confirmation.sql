SELECT
    request_id,
    CASE
        WHEN modified_at IS NULL THEN 'missing'
        WHEN modified_at <= requested_at + INTERVAL 5 SECONDS THEN 'on_time'
        ELSE 'slow'
    END AS status,
    file_path,
    modified_at AS arrived_at
FROM receipt_requests
LEFT JOIN (SELECT * FROM {{numbered_downloads}} WHERE kind = 'receipt' AND size_bytes > 0)
    ON order_number = 'WEB-' || order_digits AND modified_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY modified_at, file_path) = 1
