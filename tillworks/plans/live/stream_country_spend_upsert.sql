SELECT country, count(*) AS purchase_count, coalesce(sum(price), 0) AS spend
FROM complete_feed JOIN countries USING (ip_address)
GROUP BY country
