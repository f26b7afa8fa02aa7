SELECT *, purchase_count / sum(purchase_count) OVER (PARTITION BY country) AS share
FROM (
    SELECT country, isodow(clock)::INT AS local_weekday, hour(clock)::INT AS local_hour,
           count(*) AS purchase_count, coalesce(sum(price), 0) AS spend
    FROM timed_purchases JOIN countries USING (ip_address)
    GROUP BY ALL
)
