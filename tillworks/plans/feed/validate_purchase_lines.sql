SELECT line_id, field_count, fields_ok, price_ok, time_ok, recent_ok, category_ok, ip_ok, is_valid FROM checked_feed
