WITH days AS (
    SELECT category, dt, count(*) AS purchase_count, coalesce(sum(price), 0) AS spend FROM purchases GROUP BY ALL
)
SELECT d.*, sum(e.spend) FILTER (d.dt::DATE - e.dt::DATE < 7) AS spend_7d, sum(e.spend) AS spend_to_date,
       sum(e.spend) FILTER (d.dt::DATE - e.dt::DATE = 7) AS spend_week_before
FROM days d JOIN days e ON d.category IS NOT DISTINCT FROM e.category AND e.dt <= d.dt
GROUP BY ALL
