WITH looked_up AS (
    SELECT price, o.country_id AS old_id, n.country_id AS new_id, (old_id IS DISTINCT FROM new_id)::INT AS moved
    FROM purchases
    LEFT JOIN (SELECT * FROM deciding WHERE edition = 'installed') o USING (ip_address)
    LEFT JOIN (SELECT * FROM deciding WHERE edition = 'delivered') n USING (ip_address)
)
SELECT country_id, coalesce(sum(old_price), 0) AS old_spend, coalesce(sum(new_price), 0) AS new_spend,
       coalesce(sum(went), 0)::BIGINT AS moved_out, coalesce(sum(came), 0)::BIGINT AS moved_in
FROM (
    SELECT old_id AS country_id, price AS old_price, moved AS went FROM looked_up
    UNION ALL BY NAME
    SELECT new_id AS country_id, price AS new_price, moved AS came FROM looked_up
)
GROUP BY country_id
