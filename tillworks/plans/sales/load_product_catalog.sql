SELECT category, product_name, min(product_code) AS product_code, count(*) AS entry_count,
       min(price) AS min_price, max(price) AS max_price, count(*) OVER (PARTITION BY product_name) AS category_count
FROM product_catalog
GROUP BY category, product_name
