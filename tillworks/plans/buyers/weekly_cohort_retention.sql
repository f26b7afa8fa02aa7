WITH weekly AS (
    SELECT ip_address, price, date_trunc('week', dt::DATE)::DATE AS monday,
           min(monday) OVER (PARTITION BY ip_address) AS cohort
    FROM purchases
    WHERE ip_address <> ''
)
SELECT cohort::VARCHAR AS cohort_week, ((monday - cohort) // 7)::INT AS weeks_since,
       count(DISTINCT ip_address) AS active_buyers, cohort_size, active_buyers / cohort_size AS retention,
       coalesce(sum(price), 0) AS spend
FROM weekly JOIN (SELECT cohort, count(DISTINCT ip_address) AS cohort_size FROM weekly GROUP BY cohort) USING (cohort)
GROUP BY cohort, monday, cohort_size
