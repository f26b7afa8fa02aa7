WITH covered AS (
    SELECT ip_address FROM ipv4 JOIN all_blocks ON ip_number BETWEEN ip_start AND ip_end WHERE edition = 'installed'
)
SELECT dt,
       CASE WHEN coalesce(ip_address, '') = '' THEN 'missing'
            WHEN ip_address IN (SELECT ip_address FROM ipv6) THEN 'ipv6'
            WHEN ip_address NOT IN (SELECT ip_address FROM ipv4) THEN 'malformed'
            WHEN ip_address NOT IN (SELECT ip_address FROM covered) THEN 'no_block'
            WHEN d.country_id IS NULL THEN 'no_country_id'
            WHEN g.country_id IS NULL THEN 'no_location'
            WHEN coalesce(country_name, '') = '' THEN 'unnamed'
            ELSE 'found' END AS outcome,
       count(*) AS purchase_count, coalesce(sum(price), 0) AS spend
FROM purchases
LEFT JOIN (SELECT * FROM deciding WHERE edition = 'installed') d USING (ip_address)
LEFT JOIN geo_locations g ON g.country_id = d.country_id
GROUP BY dt, outcome
