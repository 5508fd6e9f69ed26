WITH selected AS (
    SELECT *, count(region_code) OVER (PARTITION BY request_id, region_code) AS in_region FROM {{request_purchases}}
)
SELECT
    request_id,
    count(member_id) AS purchases,
    coalesce(sum(exact_price), 0)::DOUBLE AS total_spent,
    avg(exact_price)::DOUBLE AS avg_price,
    first(region_code ORDER BY in_region DESC, region_code) AS top_region,
    (count(member_id) + 9) // 10 AS pages
FROM (SELECT DISTINCT request_id FROM member_requests)
LEFT JOIN selected USING (request_id)
GROUP BY request_id
