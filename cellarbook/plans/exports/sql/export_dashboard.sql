WITH raw_lines AS {{export_history_merge}},
history AS {{cleaned_lines}},
selected AS (SELECT member_id AS view_id, * FROM history WHERE purchase_date IS NOT NULL),
panels AS (
    SELECT view_id AS member_id, chart AS panel, item, value FROM {{chart_points}}
    UNION ALL
    SELECT
        member_id,
        'cards',
        unnest(['purchases', 'total_spent', 'avg_price', 'first_year', 'last_year']),
        unnest([
            count(*)::DOUBLE, coalesce(sum(exact_price), 0)::DOUBLE, avg(exact_price)::DOUBLE,
            min(purchase_year), max(purchase_year)
        ])
    FROM history
    GROUP BY member_id
)
SELECT member_id, export_id, panel, item, value
FROM panels
JOIN (SELECT DISTINCT member_id, export_id FROM history) USING (member_id)
