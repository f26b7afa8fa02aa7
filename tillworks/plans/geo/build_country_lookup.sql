SELECT line_no, ip_start, ip_end, country_id, country
FROM all_blocks
LEFT JOIN (SELECT country_id, coalesce(country_name, '') AS country FROM location_lines WHERE status = 'loaded')
    USING (country_id)
WHERE edition = 'delivered' AND country_id IS NOT NULL
