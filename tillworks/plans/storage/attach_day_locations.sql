SELECT dt, category, if(dt < '2024-03-17', 'root', 'outside') AS store, count(*) AS purchase_count,
       coalesce(sum(price), 0) AS spend
FROM purchases
GROUP BY ALL
