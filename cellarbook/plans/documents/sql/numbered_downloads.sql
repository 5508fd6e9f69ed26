SELECT
    *,
    nullif(regexp_extract(string_split(file_path, '/')[-1], '(?s)^WEB-(\d+).*\.pdf$', 1), '') AS order_digits
FROM downloads
