SELECT ip_address, country, count(*) AS purchase_count
FROM purchases LEFT JOIN countries USING (ip_address)
GROUP BY ALL
