SELECT coalesce(c.category, p.category) AS category, coalesce(c.product_name, p.product_name) AS product_name,
       CASE WHEN list_price IS NULL THEN 'unlisted' WHEN count(dt) = 0 THEN 'unsold' ELSE 'sold' END AS status,
       list_price, count(dt) AS purchase_count,
       count(*) FILTER (price < list_price) AS below_list, count(*) FILTER (price > list_price) AS above_list,
       coalesce(sum(price::DOUBLE - list_price::DOUBLE), 0) AS price_gap
FROM (SELECT category, product_name, min(price) AS list_price FROM product_catalog GROUP BY ALL) c
FULL JOIN purchases p ON p.category = c.category AND p.product_name = c.product_name
GROUP BY 1, 2, list_price
