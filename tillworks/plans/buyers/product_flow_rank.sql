WITH RECURSIVE steps AS (
    SELECT lag(product_name) OVER (PARTITION BY ip_address ORDER BY seconds, product_name) AS source,
           product_name AS target
    FROM timed_purchases
    WHERE product_name IN (SELECT product_name FROM product_catalog)
),
products AS (SELECT target AS product_name, count(*) OVER () AS n FROM steps GROUP BY target),
links AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS part
    FROM steps WHERE source <> target GROUP BY source, target
),
-- A product without links hands its score to all; the links of weight 0 keep every product in play.
flows AS (
    SELECT * FROM links
    UNION ALL
    SELECT product_name, unnest((SELECT list(product_name) FROM products)), 1 / n
    FROM products WHERE product_name NOT IN (SELECT source FROM links)
    UNION ALL
    SELECT product_name, product_name, 0 FROM products
),
scores (iteration, product_name, n, score) AS (
    SELECT 0, product_name, n, 1 / n FROM products
    UNION ALL
    SELECT iteration + 1, target, n, 0.15::DOUBLE / n + 0.85 * sum(score * part)
    FROM scores JOIN flows ON source = product_name
    WHERE iteration < 20
    GROUP BY iteration, target, n
)
SELECT product_name, score, (SELECT count(*) FROM links WHERE target = product_name) AS incoming_links
FROM scores
WHERE iteration = 20
