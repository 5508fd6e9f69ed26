WITH shown AS (SELECT member_id AS subject, * FROM {{cleaned_purchases}})
SELECT subject AS member_id, * EXCLUDE (subject) FROM {{control_labels}}
