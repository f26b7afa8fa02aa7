SELECT row_number() OVER (ORDER BY count(*) DESC, category NULLS FIRST, product_name NULLS FIRST)::INT AS place,
       category, product_name, count(*) AS purchase_count, coalesce(sum(price), 0) AS spend
FROM purchases
WHERE dt BETWEEN '2024-03-17' AND '2024-03-24'
GROUP BY category, product_name
QUALIFY place <= 10
