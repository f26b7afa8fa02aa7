WITH usable AS (
    SELECT *, lag(ip_start) OVER (ORDER BY line_no) AS start_before
    FROM all_blocks
    WHERE edition = 'delivered' AND country_id IS NOT NULL
)
SELECT *
FROM (
    SELECT line_no, line,
           CASE WHEN len(string_split(line, ',')) < 3 THEN 'short'
                WHEN line_no NOT IN (SELECT line_no FROM all_blocks WHERE edition = 'delivered') THEN 'bad_network'
                WHEN split_part(line, ',', 3) = '' THEN 'no_country'
                WHEN country_id IS NULL THEN 'bad_country'
                WHEN ip_start < start_before THEN 'out_of_order'
                WHEN country_id NOT IN (SELECT country_id FROM geo_locations) THEN 'unknown_country'
                WHEN written_address <> ip_start THEN 'host_bits' END AS fault
    FROM block_file_lines LEFT JOIN usable USING (line_no)
)
WHERE fault IS NOT NULL
