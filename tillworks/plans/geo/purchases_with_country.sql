SELECT purchases.*, ip_number, country
FROM purchases LEFT JOIN ipv4 USING (ip_address) LEFT JOIN countries USING (ip_address)
