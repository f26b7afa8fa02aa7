WITH counts AS (
    SELECT g.category, g.dt, count(p.dt) AS purchase_count
    FROM (
        SELECT category, unnest((SELECT list(DISTINCT dt) FROM purchases)) AS dt
        FROM (SELECT DISTINCT category FROM product_catalog)
    ) g
    LEFT JOIN purchases p ON p.category = g.category AND p.dt = g.dt
    GROUP BY ALL
)
SELECT *, median(purchase_count) OVER (PARTITION BY category, isodow(dt::DATE)) AS usual_count,
       if(purchase_count > usual_count, 'high', 'low') AS direction
FROM counts
QUALIFY abs(purchase_count - usual_count) > usual_count / 2 + 3 * sqrt(usual_count)
