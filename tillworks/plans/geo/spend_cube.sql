SELECT CASE grouping(continent, country) WHEN 0 THEN 'country' WHEN 1 THEN 'continent' ELSE 'world' END AS geo_level,
       continent, country, grouping(category) = 1 AS all_categories, category, count(*) AS purchase_count,
       coalesce(sum(price), 0) AS spend, count(DISTINCT ip_address) AS buyer_count
FROM purchases JOIN countries USING (ip_address)
GROUP BY ROLLUP (continent, country), ROLLUP (category)
HAVING count(*) > 0
