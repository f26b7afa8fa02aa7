WITH holes AS (
    SELECT ip_start, ip_end, lag(country_id) OVER (ORDER BY ip_start) AS country_id_before,
           lead(country_id) OVER (ORDER BY ip_start) AS country_id_after
    FROM flat_ranges
    QUALIFY country_id IS NULL
)
SELECT ip_start, ip_end, count(*) AS purchase_count, coalesce(sum(price), 0) AS spend,
       count(DISTINCT ip_number) AS address_count, country_id_before, country_id_after
FROM purchases JOIN ipv4 USING (ip_address) JOIN holes ON ip_number BETWEEN ip_start AND ip_end
GROUP BY ALL
