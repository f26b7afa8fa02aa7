WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY monday, category ORDER BY n DESC, product_name)::INT AS place
    FROM (
        SELECT date_trunc('week', dt::DATE)::DATE AS monday, category, product_name, count(*) AS n
        FROM purchases
        WHERE category IS NOT NULL AND product_name IS NOT NULL
        GROUP BY ALL
    )
)
SELECT r.monday::VARCHAR AS week_start, r.category, r.place, r.product_name, r.n AS purchase_count,
       p.place AS previous_place, p.n AS previous_count
FROM ranked r
LEFT JOIN ranked p ON p.monday = r.monday - 7 AND p.category = r.category AND p.product_name = r.product_name
WHERE r.place <= 10
