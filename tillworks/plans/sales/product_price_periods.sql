WITH days AS (
    SELECT product_name, dt, first(price ORDER BY n DESC, price) AS price, sum(n) AS n
    FROM (SELECT product_name, dt, price, count(*) AS n FROM purchases WHERE price > 0 GROUP BY ALL)
    WHERE product_name IS NOT NULL
    GROUP BY product_name, dt
)
SELECT product_name, min(dt) AS first_dt, max(dt) AS last_dt,
       lead(min(dt)) OVER (PARTITION BY product_name ORDER BY min(dt)) AS next_dt,
       price, sum(n)::BIGINT AS purchase_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY dt)
              - row_number() OVER (PARTITION BY product_name, price ORDER BY dt) AS run
    FROM days
)
GROUP BY product_name, price, run
