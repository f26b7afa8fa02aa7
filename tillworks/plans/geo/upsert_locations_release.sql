WITH delivered AS (SELECT * EXCLUDE (line_no, status) FROM location_lines WHERE status = 'loaded')
SELECT *, 'kept' AS change_kind FROM geo_locations ANTI JOIN delivered USING (country_id)
UNION ALL
SELECT *, 'unchanged' FROM (SELECT * FROM delivered INTERSECT SELECT * FROM geo_locations)
UNION ALL
SELECT *, if(country_id IN (SELECT country_id FROM geo_locations), 'updated', 'inserted')
FROM (SELECT * FROM delivered EXCEPT SELECT * FROM geo_locations)
