SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_dt) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT ip_address, max(dt) AS last_dt, count(*) AS purchase_count, coalesce(sum(price), 0) AS spend
    FROM purchases
    WHERE ip_address <> ''
    GROUP BY ip_address
)
