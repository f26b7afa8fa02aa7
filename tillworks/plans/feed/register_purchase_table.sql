SELECT product_name, price, purchase_dt, category, ip_address, dt FROM feed WHERE dt IS NOT NULL
