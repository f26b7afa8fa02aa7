SELECT floor(epoch_us(received_at) / 3600000000)::BIGINT * 3600 AS start_seconds, count(*) AS line_count,
       count(*) FILTER (NOT is_valid) AS invalid_lines, invalid_lines * 10 > line_count AS alert
FROM checked_feed
GROUP BY start_seconds
