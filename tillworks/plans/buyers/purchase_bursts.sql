SELECT *
FROM (
    SELECT ip_address, seconds AS start_seconds, count(*) OVER span AS peak_count,
           coalesce(sum(price) OVER span, 0) AS peak_spend, count(*) OVER (PARTITION BY ip_address) AS purchase_count
    FROM timed_purchases
    WINDOW span AS (PARTITION BY ip_address ORDER BY seconds RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING)
)
WHERE peak_count >= 5
QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY peak_count DESC, start_seconds) = 1
