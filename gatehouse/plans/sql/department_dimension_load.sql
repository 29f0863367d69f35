SELECT surrogate_key AS dm_department_id, cells[1] AS department_key, building_id AS dm_building_id,
       cells[3] AS name, cells[4] AS description, cells[5] AS parent_id,
       effective_start_date, effective_end_date, current_flag, hash_key
FROM loaded_version LEFT JOIN buildings ON building_id::TEXT = cells[2]
WHERE entity = 'departments'
