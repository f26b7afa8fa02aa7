SELECT product_name, revenue, place, so_far / total AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < 80 * total THEN 'A'
            WHEN (so_far - revenue) * 100 < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS place, sum(revenue) OVER ranking AS so_far, sum(revenue) OVER () AS total
    FROM (SELECT product_name, sum(price) AS revenue FROM purchases WHERE price > 0 GROUP BY ALL)
    WHERE product_name IS NOT NULL
    WINDOW ranking AS (ORDER BY revenue DESC, product_name)
)
