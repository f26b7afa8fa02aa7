-- Each step moves the unreported purchases up to the next shorter prefix.
WITH RECURSIVE numbers AS (SELECT ip_number FROM purchases JOIN ipv4 USING (ip_address)),
subnets (prefix_length, prefix, own_count, total_count) AS (
    SELECT 32, ip_number, count(*), count(*) FROM numbers GROUP BY ip_number
    UNION ALL
    SELECT prefix_length - 1, prefix // 2,
           sum(if(own_count * 200 >= (SELECT count(*) FROM numbers), 0, own_count))::BIGINT, sum(total_count)::BIGINT
    FROM subnets
    WHERE prefix_length > 0
    GROUP BY 1, 2
)
SELECT prefix * (4294967296 >> prefix_length) AS ip_start, prefix_length, own_count, total_count
FROM subnets
WHERE own_count * 200 >= (SELECT count(*) FROM numbers)
