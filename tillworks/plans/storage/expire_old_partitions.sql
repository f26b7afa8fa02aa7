SELECT dt, category, if(dt < '2024-02-26', 'archive', 'live') AS store,
       count(*) AS purchase_count, coalesce(sum(price), 0) AS spend
FROM purchases
GROUP BY ALL
