SELECT country,
       (row_number() OVER (
           PARTITION BY country ORDER BY price DESC, purchase_dt NULLS FIRST, ip_address, product_name NULLS FIRST
       ))::INT AS place,
       price, purchase_dt, ip_address, product_name
FROM purchases JOIN countries USING (ip_address)
WHERE price IS NOT NULL
QUALIFY place <= 10
