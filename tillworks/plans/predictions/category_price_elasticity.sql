WITH weeks AS (
    SELECT category, product_name, first(price ORDER BY n DESC, price) AS price, sum(n) AS n
    FROM (
        SELECT category, product_name, date_trunc('week', dt::DATE) AS monday, price, count(*) AS n
        FROM purchases SEMI JOIN product_catalog USING (category, product_name)
        WHERE price > 0
        GROUP BY ALL
    )
    GROUP BY category, product_name, monday
)
SELECT category, count(DISTINCT product_name) AS product_count, count(*) AS observation_count,
       CASE WHEN count(DISTINCT (product_name, price)) > product_count THEN sum(x * y) / sum(x * x) END AS elasticity
FROM (
    SELECT *, ln(price::DOUBLE) - avg(ln(price::DOUBLE)) OVER product AS x, ln(n) - avg(ln(n)) OVER product AS y
    FROM weeks
    WINDOW product AS (PARTITION BY category, product_name)
)
GROUP BY category
