WITH files AS (
    SELECT kind, file_path, order_digits, max(modified_at) AS modified_at FROM {{numbered_downloads}} GROUP BY ALL
)
SELECT
    files.kind,
    file_path,
    modified_at,
    CASE
        WHEN files.order_digits IS NULL THEN 'not_order_pdf'
        WHEN claimed.kind IS NULL THEN 'unclaimed'
        ELSE 'superseded'
    END AS reason
FROM files
LEFT JOIN {{claimed_documents}} AS claimed ON claimed.kind = files.kind AND claimed.order_digits = files.order_digits
QUALIFY reason <> 'superseded'
    OR row_number() OVER (PARTITION BY files.kind, files.order_digits ORDER BY modified_at DESC, file_path DESC) > 1
