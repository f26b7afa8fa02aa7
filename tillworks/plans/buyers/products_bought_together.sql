WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_name) AS baskets FROM basket_items)
SELECT a.product_name,
       row_number() OVER (PARTITION BY a.product_name ORDER BY count(*) DESC, b.product_name)::INT AS place,
       b.product_name AS partner_name, count(*) AS basket_count, count(*) / a.baskets AS confidence,
       count(*) / a.baskets / (b.baskets / (SELECT max(basket) FROM items)) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product_name <> b.product_name
GROUP BY a.product_name, b.product_name, a.baskets, b.baskets
QUALIFY place <= 5
