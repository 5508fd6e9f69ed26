WITH selected AS (SELECT 0 AS view_id, * FROM {{cleaned_purchases}} WHERE purchase_date IS NOT NULL)
SELECT chart, item, value FROM {{chart_points}}
