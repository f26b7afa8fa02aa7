SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY coalesce(sum(price), 0) DESC, ip_start, prefix_length)::INT
           AS place,
       ip_start, prefix_length, count(*) AS purchase_count, coalesce(sum(price), 0) AS spend,
       count(DISTINCT ip_number) AS address_count
FROM purchases JOIN countries USING (ip_address) JOIN ipv4 USING (ip_address)
GROUP BY country, ip_start, prefix_length
QUALIFY place <= 10
