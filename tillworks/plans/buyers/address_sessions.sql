SELECT ip_address, min(seconds) AS start_seconds, max(seconds) AS end_seconds, count(*) AS purchase_count,
       coalesce(sum(price), 0) AS spend, count(DISTINCT category) AS category_count
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY ip_address ORDER BY seconds) AS session_no
    FROM (
        SELECT *, seconds - lag(seconds) OVER (PARTITION BY ip_address ORDER BY seconds) AS pause FROM timed_purchases
    )
)
GROUP BY ip_address, session_no
