SELECT category, row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, product_name)::INT AS place,
       product_name, count(*) AS purchase_count
FROM complete_feed
WHERE category IN (SELECT category FROM product_catalog)
GROUP BY category, product_name
QUALIFY place <= 10
