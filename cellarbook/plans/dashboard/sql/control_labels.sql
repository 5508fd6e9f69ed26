-- Labels the relation shown (subject and cleaned purchases), which the enclosing statement provides.
WITH figures AS (
    SELECT
        subject,
        count(member_id) AS purchases,
        round_even(coalesce(sum(exact_price), 0)::DOUBLE, 0)::BIGINT AS pounds,
        round_even((10 * sum(exact_price))::DOUBLE / count(exact_price), 0) / 10 AS mean,
        min(purchase_year) AS first_year,
        max(purchase_year) AS last_year,
        list(DISTINCT product_type) FILTER (member_id IS NOT NULL) AS types,
        list(DISTINCT price_band) FILTER (price_band IS NOT NULL) AS bands
    FROM shown
    GROUP BY subject
),
controls AS (
    SELECT
        subject,
        unnest(['card', 'type', 'band', 'year_bound', 'year_mark']) AS control,
        unnest([
            [
                format('{:,}', purchases),
                format('£{:,}', pounds),
                format('£{:.1f}', mean),
                format('{:04d} - {:04d}', first_year, last_year)
            ],
            list_concat(['All'], list_sort(types)),
            list_concat(['All'], list_sort(bands)),
            [bound::VARCHAR FOR bound IN [first_year, last_year] IF bound IS NOT NULL],
            generate_series(first_year, last_year, 2)::VARCHAR[]
        ]) AS labels
    FROM figures
)
SELECT subject, control, unnest(range(len(labels)))::INT AS position, unnest(labels) AS label
FROM controls
