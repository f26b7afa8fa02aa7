SELECT from_category, to_category, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS probability, avg(gap) AS mean_gap_seconds
FROM (
    SELECT lag(category) OVER buyer AS from_category, category AS to_category, seconds - lag(seconds) OVER buyer AS gap
    FROM timed_purchases
    WHERE category IS NOT NULL
    WINDOW buyer AS (PARTITION BY ip_address ORDER BY seconds, category)
)
WHERE from_category IS NOT NULL
GROUP BY from_category, to_category
