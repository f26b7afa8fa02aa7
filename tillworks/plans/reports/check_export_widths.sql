SELECT column_name, text_value, length(text_value)::INT AS text_length, max_length, count(*) AS row_count
FROM (
    SELECT 'category' AS column_name, category AS text_value, 40 AS max_length FROM purchases
    UNION ALL SELECT 'product_name', product_name, 100 FROM purchases
    UNION ALL SELECT 'country', country_name, 40 FROM geo_locations
)
WHERE length(text_value) > max_length
GROUP BY ALL
