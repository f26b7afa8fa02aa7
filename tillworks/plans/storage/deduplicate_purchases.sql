SELECT product_name, price, purchase_dt, category, ip_address, min(dt) AS dt, count(*) AS copies
FROM purchases
GROUP BY ALL
