SELECT
    order_number,
    'https://www.shop.example/CustomFileDownload/DownloadInvoice?orderNumber=' || order_number AS receipt_url,
    count(DISTINCT request_id) AS requests,
    min(requested_at) AS first_requested_at,
    order_number IN (
        SELECT 'WEB-' || order_digits
        FROM {{numbered_downloads}}
        WHERE kind = 'receipt' AND size_bytes > 0 AND order_digits IS NOT NULL
    ) AS downloaded
FROM receipt_requests
WHERE order_number <> ''
GROUP BY order_number
