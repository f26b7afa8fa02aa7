SELECT *, ip_end - ip_start + 1 AS address_count FROM flat_ranges WHERE country_id IS NOT NULL
