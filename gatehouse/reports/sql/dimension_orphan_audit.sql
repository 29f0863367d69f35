WITH link (entity, entity_key, column_name, missing_value) AS (
    SELECT 'persons', person_key, 'department_id', department_id
    FROM latest_person ANTI JOIN department_landing ON department_id = department_key
    UNION ALL
    SELECT 'persons', person_key, 'position_id', position_id::TEXT
    FROM latest_person ANTI JOIN job_positions USING (position_id)
    UNION ALL
    SELECT 'departments', department_key, 'building_id', building_id::TEXT
    FROM latest_department ANTI JOIN buildings USING (building_id)
    UNION ALL
    SELECT 'departments', d.department_key, 'parent_id', d.parent_id
    FROM latest_department d ANTI JOIN department_landing known ON d.parent_id = known.department_key
    UNION ALL
    SELECT 'locations', location_key, 'building_id', building_id::TEXT
    FROM latest_location ANTI JOIN buildings USING (building_id)
    UNION ALL
    SELECT 'locations', location_key, 'security_id', security_id::TEXT
    FROM latest_location ANTI JOIN security_levels USING (security_id)
    UNION ALL
    SELECT 'locations', location_key, 'gate_id', gate_id::TEXT
    FROM latest_location ANTI JOIN gate_landing ON gate_id = gate_key
    UNION ALL
    SELECT 'passcards', passcard_key::TEXT, 'person_id', person_id
    FROM latest_passcard ANTI JOIN person_landing ON person_id = person_key
    UNION ALL
    SELECT 'passcards', passcard_key::TEXT, 'security_id', security_id::TEXT
    FROM latest_passcard ANTI JOIN security_levels USING (security_id)
)
SELECT * FROM link WHERE missing_value IS NOT NULL
