WITH inserted AS (
    SELECT product_name, price, purchase_dt, category, ip_address, dt FROM complete_feed WHERE dt IS NOT NULL
    EXCEPT
    SELECT product_name, price, purchase_dt, category, ip_address, dt FROM purchases
)
SELECT dt, count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_inserted,
       count(*) AS rows_after, coalesce(sum(price), 0) AS spend_after
FROM (SELECT dt, price, true AS is_old FROM purchases UNION ALL SELECT dt, price, false FROM inserted)
GROUP BY dt
