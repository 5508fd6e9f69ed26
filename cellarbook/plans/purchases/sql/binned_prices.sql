-- Bins the relation prices (subject, exact_price), which the enclosing statement provides, for each subject.
WITH priced AS (SELECT subject, (exact_price * 100)::DOUBLE AS pence FROM prices WHERE exact_price IS NOT NULL),
ranges AS (SELECT subject, min(pence) AS lowest, max(pence) AS highest FROM priced GROUP BY subject),
round_widths AS (
    SELECT *, unnest(flatten([[10 ** power, 2 * 10 ** power, 5 * 10 ** power] FOR power IN range(20)])) AS width
    FROM ranges
),
scales AS (
    SELECT subject, lowest, CASE WHEN lowest = highest THEN 100 ELSE min(width) END AS width
    FROM round_widths
    WHERE floor(highest / width) - floor(lowest / width) + 1 <= 20
    GROUP BY subject, lowest, highest
)
SELECT
    subject,
    (floor(pence / width) - floor(lowest / width))::INT AS bin_no,
    floor(pence / width) * width / 100 AS bin_start,
    width / 100 AS bin_width,
    count(*) AS purchases
FROM priced
JOIN scales USING (subject)
GROUP BY ALL
