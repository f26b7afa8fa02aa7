SELECT min(ip_start) AS ip_start, max(ip_end) AS ip_end, old_id AS old_country_id, new_id AS new_country_id,
       CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed' ELSE 'moved' END AS change_kind
FROM (
    SELECT *, row_number() OVER (ORDER BY ip_start)
              - row_number() OVER (PARTITION BY old_id, new_id ORDER BY ip_start) AS run
    FROM stretches
)
WHERE old_id IS DISTINCT FROM new_id
GROUP BY old_id, new_id, run
