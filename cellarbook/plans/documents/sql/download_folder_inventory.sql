WITH files AS (
    SELECT *
    FROM downloads
    WHERE ends_with(file_path, '.pdf')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, size_bytes DESC) = 1
)
SELECT
    regexp_replace(file_path, '/?[^/]*$', '') AS folder,
    count(*) AS pdf_files,
    sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes = 0) AS empty_files,
    first(file_path ORDER BY modified_at DESC, file_path DESC) AS newest_path,
    max(modified_at) AS newest_at
FROM files
GROUP BY folder
