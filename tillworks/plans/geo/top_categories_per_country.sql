SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, category)::INT AS place, category,
       count(*) AS purchase_count, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share,
       share / (sum(count(*)) OVER (PARTITION BY category) / sum(count(*)) OVER ()) AS lift
FROM purchases JOIN countries USING (ip_address)
WHERE category IS NOT NULL
GROUP BY country, category
QUALIFY place <= 3
