WITH raw_lines AS (SELECT * FROM purchases)
SELECT * FROM {{cleaned_lines}}
