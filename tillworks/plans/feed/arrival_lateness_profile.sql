SELECT *, sum(line_count) OVER (PARTITION BY arrival_date ORDER BY days_late)
          / sum(line_count) OVER (PARTITION BY arrival_date) AS cumulative_share
FROM (
    SELECT make_timestamp(epoch_us(received_at))::DATE::VARCHAR AS arrival_date,
           floor((epoch_us(received_at) - seconds * 1000000) / 86400000000)::INT AS days_late,
           count(*) AS line_count, coalesce(sum(price), 0) AS spend
    FROM complete_feed
    WHERE seconds IS NOT NULL
    GROUP BY ALL
)
