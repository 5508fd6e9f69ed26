WITH cleaned AS {{cleaned_purchases}},
counts AS (
    SELECT 'type' AS dimension, product_type AS item, count(*) AS purchases FROM cleaned GROUP BY product_type
    UNION ALL
    SELECT 'band', price_band, count(member_id) FROM {{price_bands}} LEFT JOIN cleaned USING (price_band) GROUP BY ALL
    UNION ALL
    SELECT 'region', region_code, count(*) FROM cleaned WHERE region_code IS NOT NULL GROUP BY region_code
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY purchases DESC, item)::INT AS position
FROM counts
QUALIFY dimension <> 'region' OR position <= 10
