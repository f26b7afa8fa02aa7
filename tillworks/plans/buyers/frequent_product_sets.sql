-- One row per frequent set and basket that holds it; each step extends the sets by a later name.
WITH RECURSIVE holders (basket, products, last_name, set_size, basket_count, baskets) AS (
    SELECT basket, product_name, product_name, 1, count(*) OVER (PARTITION BY product_name), max(basket) OVER ()
    FROM basket_items
    UNION ALL
    SELECT basket, products || ',' || product_name, product_name, set_size + 1,
           count(*) OVER (PARTITION BY products, product_name), baskets
    FROM holders JOIN basket_items USING (basket)
    WHERE product_name > last_name AND basket_count >= 10 AND basket_count * 1000 >= baskets
)
SELECT DISTINCT products, set_size, basket_count, basket_count / baskets AS support
FROM holders
WHERE set_size > 1 AND basket_count >= 10 AND basket_count * 1000 >= baskets
