SELECT dt, category, product_name, count(*) AS purchase_count, coalesce(sum(price), 0) AS spend
FROM (
    SELECT dt, category, product_name, price FROM purchases
    UNION ALL
    SELECT dt, category, product_name, price FROM complete_feed WHERE dt IS NOT NULL
)
GROUP BY ALL
