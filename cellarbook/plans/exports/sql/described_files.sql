SELECT
    *,
    CASE
        WHEN content = '' THEN 'empty'
        WHEN lines[2] = 'Product name,Product code,Purchase date,Purchase price,Drink date' THEN 'ok'
        ELSE 'bad_header'
    END AS status,
    CASE WHEN lines[1] NOT LIKE '%/0000' THEN
        try_strptime(regexp_extract(lines[1], '^\x{FEFF}?#Download date: (\d\d/\d\d/\d{4})$', 1), '%m/%d/%Y')::DATE
    END AS download_date
FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM export_files)
