WITH selected AS (SELECT request_id AS view_id, * FROM {{request_purchases}})
SELECT view_id AS request_id, chart, item, value FROM {{chart_points}}
