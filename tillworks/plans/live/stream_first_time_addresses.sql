SELECT ip_address, line_id, seconds AS first_seconds, product_name, category, price
FROM complete_feed ANTI JOIN purchases USING (ip_address)
WHERE seconds IS NOT NULL AND ip_address <> ''
QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY seconds, line_id) = 1
