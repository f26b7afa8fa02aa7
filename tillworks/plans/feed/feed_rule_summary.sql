SELECT rule, line_count, failed_lines
FROM (SELECT count(*) AS line_count, count(nullif(COLUMNS('.*_ok|is_valid'), true)) FROM checked_feed)
UNPIVOT (failed_lines FOR rule IN (fields_ok, price_ok, time_ok, recent_ok, category_ok, ip_ok, is_valid))
