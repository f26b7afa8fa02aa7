SELECT line_id, product_name, price, purchase_dt, category, ip_address, country
FROM complete_feed LEFT JOIN countries USING (ip_address)
