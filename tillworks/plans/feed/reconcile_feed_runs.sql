SELECT coalesce(r.run_id, l.run_id) AS run_id, expected_lines,
       count(line) AS received_lines, count(DISTINCT line) AS distinct_lines,
       CASE WHEN r.run_id IS NULL THEN 'unknown_run'
            WHEN expected_lines IS NULL THEN 'no_expectation'
            WHEN received_lines = expected_lines THEN 'complete'
            WHEN received_lines < expected_lines THEN 'short'
            ELSE 'over' END AS status
FROM feed_runs r FULL JOIN purchase_lines l ON r.run_id = l.run_id
GROUP BY r.run_id, l.run_id, expected_lines
