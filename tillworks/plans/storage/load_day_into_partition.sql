SELECT product_name, price, purchase_dt, category, ip_address, dt FROM purchases WHERE dt = '2024-03-24'
UNION ALL
SELECT product_name, price, purchase_dt, category, ip_address, dt FROM feed WHERE dt = '2024-03-24'
