SELECT
    kind,
    order_digits,
    file_path AS source_path,
    modified_at,
    if(kind = 'receipt', 'Data/receipts/receipt_', 'Data/wine_notes/wine_notes_')
        || order_digits || '.pdf' AS target_path
FROM {{numbered_downloads}}
WHERE kind IN ('receipt', 'wine_notes') AND order_digits IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, order_digits ORDER BY modified_at DESC, file_path DESC) = 1
