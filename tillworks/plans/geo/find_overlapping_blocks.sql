SELECT r.ip_start, r.ip_end, count(*) FILTER (b.prefix_length = r.prefix_length) AS row_count,
       count(DISTINCT b.prefix_length) - 1 AS wider_ranges, count(DISTINCT b.country_id) > 1 AS conflicting
FROM (SELECT DISTINCT ip_start, ip_end, prefix_length FROM blocks) r
JOIN blocks b ON b.ip_start <= r.ip_start AND r.ip_end <= b.ip_end
GROUP BY r.ip_start, r.ip_end
HAVING count(*) > 1
