WITH filed AS (
    SELECT dt AS old_day, coalesce(clock::DATE::VARCHAR, dt) AS new_day, price
    FROM purchases LEFT JOIN times USING (purchase_dt)
)
SELECT dt, count(*) FILTER (old_day = dt) AS rows_before,
       count(*) FILTER (new_day <> dt) AS moved_out, count(*) FILTER (old_day <> dt) AS moved_in,
       count(*) FILTER (new_day = dt) AS rows_after, coalesce(sum(price) FILTER (new_day = dt), 0) AS spend_after
FROM (SELECT *, unnest(list_distinct([old_day, new_day])) AS dt FROM filed)
GROUP BY dt
