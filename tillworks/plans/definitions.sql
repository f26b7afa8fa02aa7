-- Shared readings of the input tables, put in front of each query's SQL. Written for DuckDB, and for
-- being obviously right rather than fast.
WITH
split_lines AS (
    SELECT *, string_split(line, ',') AS fields,
           nullif(regexp_extract(line, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}'), '') AS matched_text
    FROM purchase_lines
),
-- Every well-formed time text, with its meaning.
times AS (
    SELECT purchase_dt, clock, offset_minutes, epoch_us(clock) // 1000000 - offset_minutes * 60 AS seconds
    FROM (
        SELECT purchase_dt, try_cast(purchase_dt[1:19] AS TIMESTAMP) AS clock,
               if(purchase_dt[20] = '-', -1, 1)
                   * (try_cast(purchase_dt[21:22] AS INT) * 60 + try_cast(purchase_dt[23:24] AS INT)) AS offset_minutes
        FROM (SELECT purchase_dt FROM purchases UNION SELECT fields[3] FROM split_lines)
        WHERE regexp_full_match(purchase_dt, '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d[+-]\d\d[0-5]\d')
    )
    WHERE clock IS NOT NULL AND purchase_dt[12:13] <= '23' AND abs(offset_minutes) <= 18 * 60
),
-- The rows of both releases of the blocks, before any check.
block_texts AS (
    SELECT 'installed' AS edition, NULL::BIGINT AS line_no, network, country_id FROM ip_blocks
    UNION ALL
    SELECT 'delivered', line_no, split_part(line, ',', 1),
           try_cast(regexp_extract(split_part(line, ',', 3), '^\d{1,18}$') AS BIGINT)
    FROM block_file_lines
),
address_texts AS (
    SELECT ip_address FROM purchases UNION SELECT fields[5] FROM split_lines
),
-- Every valid IPv4 text, also those inside networks and at the end of IPv6 texts.
ipv4 AS (
    SELECT ip_address, ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS ip_number
    FROM (
        SELECT ip_address, try_cast(string_split(ip_address, '.') AS SMALLINT[])::BIGINT[] AS octets
        FROM (
            SELECT string_split(ip_address, ':')[-1] AS ip_address FROM address_texts
            UNION SELECT split_part(network, '/', 1) FROM block_texts
        )
        WHERE regexp_full_match(ip_address, '\d{1,3}(\.\d{1,3}){3}')
    )
    WHERE list_max(octets) <= 255
),
ipv6 AS (
    SELECT ip_address
    FROM (
        SELECT ip_address,
               if(string_split(ip_address, ':')[-1] IN (SELECT ip_address FROM ipv4),
                  regexp_replace(ip_address, '[^:]*$', '0:0'), ip_address) AS hex
        FROM address_texts
    )
    WHERE regexp_full_match(hex, '[[:xdigit:]]{1,4}(:[[:xdigit:]]{1,4}){7}')
       OR regexp_full_match(hex, '(([[:xdigit:]]{1,4}:)+|:)((:[[:xdigit:]]{1,4})+|:)')
          AND len(regexp_extract_all(hex, '[^:]+')) < 8
),
all_blocks AS (
    SELECT edition, line_no, country_id, prefix_length, ip_number AS written_address,
           ip_number // size * size AS ip_start, ip_number // size * size + size - 1 AS ip_end
    FROM (
        SELECT *, try_cast(regexp_extract(network, '^[^/]*/(\d\d?)$', 1) AS INT) AS prefix_length,
               4294967296 >> prefix_length AS size
        FROM block_texts
    ) JOIN ipv4 ON ip_address = split_part(network, '/', 1)
    WHERE prefix_length <= 32
),
blocks AS (SELECT * FROM all_blocks WHERE edition = 'installed' AND country_id IS NOT NULL),
-- For each release, the block that decides each address that occurs.
deciding AS (
    SELECT edition, ip_address, country_id, ip_start, prefix_length
    FROM ipv4 JOIN all_blocks ON ip_number BETWEEN ip_start AND ip_end
    WHERE country_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edition, ip_address ORDER BY prefix_length DESC, country_id) = 1
),
countries AS (
    SELECT ip_address, ip_start, prefix_length, coalesce(country_name, '') AS country, continent_name AS continent
    FROM deciding JOIN geo_locations USING (country_id)
    WHERE edition = 'installed'
),
-- The address space, cut wherever a block of either release begins or ends.
stretches AS (
    SELECT s.ip_start, s.ip_end,
           arg_min(b.country_id, (-b.prefix_length, b.country_id)) FILTER (edition = 'installed') AS old_id,
           arg_min(b.country_id, (-b.prefix_length, b.country_id)) FILTER (edition = 'delivered') AS new_id
    FROM (
        SELECT cut AS ip_start, lead(cut, 1, 4294967296) OVER (ORDER BY cut) - 1 AS ip_end
        FROM (SELECT unnest([ip_start, ip_end + 1]) AS cut FROM all_blocks UNION SELECT 0)
        WHERE cut < 4294967296
    ) s
    LEFT JOIN (SELECT * FROM all_blocks WHERE country_id IS NOT NULL) b ON s.ip_start BETWEEN b.ip_start AND b.ip_end
    GROUP BY ALL
),
-- The longest runs of addresses with one installed country id, or with none.
flat_ranges AS (
    SELECT min(ip_start) AS ip_start, max(ip_end) AS ip_end, old_id AS country_id
    FROM (
        SELECT *, row_number() OVER (ORDER BY ip_start)
                  - row_number() OVER (PARTITION BY old_id ORDER BY ip_start) AS run
        FROM stretches
    )
    GROUP BY old_id, run
),
location_lines AS (
    SELECT line_no,
           CASE WHEN f IS NULL THEN 'malformed'
                WHEN line_no = max(line_no) OVER (PARTITION BY f[1]::BIGINT) THEN 'loaded'
                ELSE 'superseded' END AS status,
           f[1]::BIGINT AS country_id, f[2] AS locale_code, f[3] AS continent_code, f[4] AS continent_name,
           f[5] AS country_code, f[6] AS country_name, CASE f[7] WHEN '0' THEN 0 WHEN '1' THEN 1 END AS in_bloc
    FROM (
        SELECT line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw,
               [nullif(if(r[1] = '"', replace(r[2:-2], '""', '"'), r), '') FOR r IN raw] AS unquoted,
               CASE WHEN len(raw) = 7 AND array_to_string(raw, ',') = line
                     AND regexp_full_match(unquoted[1], '\d{1,18}') THEN unquoted END AS f
        FROM location_file_lines
    )
),
-- Every line with its fields by position, its day and its instant.
feed AS (
    SELECT line_id, run_id, received_at, line, matched_text, len(fields)::INT AS field_count,
           fields[1] AS product_name,
           CASE WHEN regexp_full_match(fields[2], ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(fields[2] AS FLOAT)) THEN try_cast(fields[2] AS FLOAT) END AS price,
           fields[3] AS purchase_dt, fields[4] AS category, fields[5] AS ip_address,
           CASE WHEN regexp_matches(matched_text, '^\d{4}') THEN try_cast(matched_text AS DATE)::VARCHAR END AS dt,
           seconds,
           coalesce(epoch_us(received_at) - seconds * 1000000 BETWEEN 0 AND 168 * 3600000000, false) AS is_recent
    FROM split_lines LEFT JOIN times ON purchase_dt = fields[3]
),
complete_feed AS (SELECT * FROM feed WHERE field_count = 5),
checked_feed AS (
    SELECT *, fields_ok AND price_ok AND recent_ok AND category_ok AND ip_ok AS is_valid
    FROM (
        SELECT line_id, run_id, received_at, field_count, field_count = 5 AS fields_ok, price IS NOT NULL AS price_ok,
               seconds IS NOT NULL AS time_ok, is_recent AS recent_ok,
               coalesce(category IN (SELECT category FROM product_catalog), false) AS category_ok,
               coalesce(ip_address IN (SELECT ip_address FROM ipv4 UNION SELECT ip_address FROM ipv6), false) AS ip_ok
        FROM feed
    )
),
timed_purchases AS (SELECT * FROM purchases JOIN times USING (purchase_dt) WHERE ip_address <> ''),
basket_items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY ip_address, dt) AS basket, product_name
    FROM purchases
    WHERE ip_address <> '' AND product_name IN (SELECT product_name FROM product_catalog)
)
