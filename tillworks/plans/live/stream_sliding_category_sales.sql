SELECT (floor(seconds / 900)::BIGINT - steps_back) * 900 AS start_seconds, category,
       count(*) AS purchase_count, coalesce(sum(price), 0) AS spend
FROM (SELECT *, unnest([0, 1, 2, 3]) AS steps_back FROM complete_feed WHERE is_recent)
GROUP BY ALL
