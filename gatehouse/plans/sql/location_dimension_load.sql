SELECT surrogate_key AS dm_location_id, cells[1] AS location_key,
       b.building_id AS dm_building_id, s.security_id AS dm_security_id,
       cells[4]::BIGINT AS gate_id, g.since AS gate_since,
       cells[5]::BIGINT AS room_number, cells[6]::BIGINT AS floor_number, cells[7] AS description,
       effective_start_date, effective_end_date, current_flag, hash_key
FROM loaded_version v
LEFT JOIN buildings b ON b.building_id::TEXT = cells[2]
LEFT JOIN security_levels s ON s.security_id::TEXT = cells[3]
ASOF LEFT JOIN (SELECT * FROM landed_version WHERE entity = 'gates') g
    ON g.key = cells[4] AND g.since <= effective_start_date
WHERE v.entity = 'locations'
