SELECT run_id, sender, expected_lines, line_id AS closing_line_id,
       epoch_us(received_at) - epoch_us(started_at) AS elapsed_micros
FROM feed_runs JOIN purchase_lines USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at, line_id) = expected_lines
