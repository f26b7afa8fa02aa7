SELECT row_number() OVER (ORDER BY count(*) DESC, category NULLS FIRST)::INT AS place, category,
       count(*) AS purchase_count, count(line_id) AS feed_count
FROM (SELECT category, line_id FROM complete_feed UNION ALL SELECT category, NULL FROM purchases)
GROUP BY category
QUALIFY place <= 10
