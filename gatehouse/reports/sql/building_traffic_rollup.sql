SELECT (4 - bit_count(grouping(country, city, building_id, floor_number)))::INT AS depth,
       country, city, building_id, floor_number, count(*) AS passages,
       count(*) FILTER (dm_status_id IN (3, 4, 5)) AS denied, count(DISTINCT dm_passcard_key) AS cards
FROM passage LEFT JOIN place USING (dm_gate_key) LEFT JOIN buildings USING (building_id)
GROUP BY ROLLUP (country, city, building_id, floor_number)
HAVING count(*) > 0
