WITH RECURSIVE visits AS (SELECT DISTINCT ip_address, product_name, seconds FROM timed_purchases),
links AS (
    SELECT a.ip_address AS a, b.ip_address AS b
    FROM visits a JOIN visits b USING (product_name, seconds)
    WHERE a.ip_address <> b.ip_address
    GROUP BY ALL
    HAVING count(*) >= 3
),
reach (ip_address, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT ip_address, b FROM reach JOIN links ON a = other
)
SELECT ip_address, min(other) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM links WHERE a = ip_address) AS link_count
FROM reach
GROUP BY ip_address
