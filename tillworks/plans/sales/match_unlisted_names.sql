-- DuckDB's edit distance counts bytes, so each pair's characters are first mapped to single bytes.
WITH unlisted AS (
    SELECT product_name, lower(trim(product_name, ' ')) AS a, count(*) AS purchase_count
    FROM purchases ANTI JOIN product_catalog USING (product_name)
    WHERE product_name IS NOT NULL
    GROUP BY ALL
),
listed AS (SELECT DISTINCT product_name AS catalog_name, lower(trim(product_name, ' ')) AS b FROM product_catalog),
distances AS (
    SELECT product_name, catalog_name,
           levenshtein(translate(a, used, bytes), translate(b, used, bytes))::INT AS distance
    FROM (
        SELECT *, array_to_string(list_distinct(string_split(a || b, '')), '') AS used,
               (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) codes (code)) AS bytes
        FROM unlisted JOIN listed ON length(a) BETWEEN length(b) - 2 AND length(b) + 2
        WHERE levenshtein(a, b) <= 8
    )
)
SELECT product_name, purchase_count, catalog_name, distance
FROM unlisted LEFT JOIN (SELECT * FROM distances WHERE distance <= 2) USING (product_name)
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY distance, catalog_name) = 1
