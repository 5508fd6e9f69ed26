WITH selected AS {{view_purchases}}
SELECT * FROM {{chart_points}}
