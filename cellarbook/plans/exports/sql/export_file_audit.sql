SELECT
    export_id,
    member_id,
    status,
    download_date,
    count(*) FILTER (NOT found.malformed) AS records,
    count(*) FILTER (found.malformed) AS malformed,
    count(*) FILTER (NOT found.malformed AND product_name IS NULL) AS nameless
FROM {{described_files}}
LEFT JOIN {{export_records}} AS found USING (export_id, member_id)
GROUP BY export_id, member_id, status, download_date
