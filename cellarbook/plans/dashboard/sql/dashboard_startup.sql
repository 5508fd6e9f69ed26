WITH shown AS (SELECT * FROM (SELECT 0 AS subject) LEFT JOIN {{cleaned_purchases}} ON true)
SELECT * EXCLUDE (subject) FROM {{control_labels}}
