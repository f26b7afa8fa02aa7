SELECT sender, count(*) AS line_count,
       count(*) FILTER (NOT fields_ok) AS bad_fields, count(*) FILTER (NOT price_ok) AS bad_price,
       count(*) FILTER (NOT recent_ok) AS bad_time, count(*) FILTER (NOT category_ok) AS bad_category,
       count(*) FILTER (NOT ip_ok) AS bad_ip, count(*) FILTER (NOT is_valid) AS invalid_lines
FROM checked_feed LEFT JOIN feed_runs USING (run_id)
GROUP BY sender
