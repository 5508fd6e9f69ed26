WITH judged AS (
    SELECT
        member_id,
        drink_start_year,
        CASE
            WHEN drink_start_year IS NULL THEN 'no_window'
            WHEN drink_start_year > 2026 THEN 'too_young'
            WHEN drink_years[2] < 2026 THEN 'past'
            ELSE 'ready'
        END AS state
    FROM {{cleaned_purchases}}
)
SELECT
    member_id,
    count(*) FILTER (state = 'too_young') AS too_young,
    count(*) FILTER (state = 'ready') AS ready,
    count(*) FILTER (state = 'past') AS past,
    count(*) FILTER (state = 'no_window') AS no_window,
    min(drink_start_year) FILTER (state = 'too_young') AS next_start_year
FROM judged
GROUP BY member_id
