WITH calendar AS (
    SELECT unnest(generate_series(min(dt)::DATE, max(dt)::DATE, INTERVAL 1 DAY))::DATE::VARCHAR AS day FROM purchases
)
SELECT day AS dt, count(dt) AS row_count,
       count(DISTINCT (product_name, price, purchase_dt, category, ip_address)) FILTER (dt IS NOT NULL)
           AS distinct_rows,
       count(dt) FILTER (product_name || price || purchase_dt || category || ip_address IS NULL) AS incomplete_rows,
       count(dt) - count(seconds) AS bad_time_rows, min(seconds) AS first_seconds, max(seconds) AS last_seconds
FROM calendar LEFT JOIN purchases ON dt = day LEFT JOIN times USING (purchase_dt)
GROUP BY day
