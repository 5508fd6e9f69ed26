WITH raw_lines AS {{export_load}},
cleaned AS {{cleaned_lines}},
accepted AS (SELECT export_id FROM {{described_files}} WHERE status = 'ok'),
counts AS (
    SELECT export_id, 'type' AS dimension, product_type AS name, count(*) AS n FROM cleaned GROUP BY ALL
    UNION ALL
    SELECT export_id, 'band', price_band, count(member_id)
    FROM (SELECT export_id, unnest((SELECT list(price_band) FROM {{price_bands}})) AS price_band FROM accepted)
    LEFT JOIN cleaned USING (export_id, price_band)
    GROUP BY ALL
    UNION ALL
    SELECT export_id, 'region', region_code, count(*) FROM cleaned WHERE region_code IS NOT NULL GROUP BY ALL
),
lists AS (
    SELECT
        export_id,
        list({'name': name, 'n': n} ORDER BY n DESC, name) FILTER (dimension = 'type') AS types,
        list({'name': name, 'n': n} ORDER BY n DESC, name) FILTER (dimension = 'band') AS bands,
        list({'name': name, 'n': n} ORDER BY n DESC, name) FILTER (dimension = 'region') AS regions
    FROM counts
    GROUP BY export_id
),
figures AS (
    SELECT
        export_id,
        count(member_id) AS purchases,
        coalesce(sum(exact_price), 0)::DOUBLE AS total_spent,
        avg(exact_price)::DOUBLE AS avg_price,
        min(purchase_price) AS min_price,
        max(purchase_price) AS max_price,
        min(purchase_date) AS first_date,
        max(purchase_date) AS last_date,
        min(vintage) AS min_vintage,
        max(vintage) AS max_vintage
    FROM accepted
    LEFT JOIN cleaned USING (export_id)
    GROUP BY export_id
)
SELECT figures.*, coalesce(types, []) AS type_counts, bands AS band_counts, coalesce(regions[:10], []) AS top_regions
FROM figures
JOIN lists USING (export_id)
