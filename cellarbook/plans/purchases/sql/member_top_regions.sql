SELECT
    member_id,
    row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, region_code)::INT AS position,
    region_code,
    count(*) AS purchases,
    count(*) / sum(count(*)) OVER (PARTITION BY member_id)::DOUBLE AS share
FROM {{cleaned_purchases}}
WHERE region_code IS NOT NULL
GROUP BY member_id, region_code
QUALIFY position <= 10
