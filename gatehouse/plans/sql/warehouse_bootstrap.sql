SELECT layer, table_name, 0::BIGINT AS row_count
FROM unnest(['landing', 'staging', 'target']) layers (layer),
     unnest(['dm_person', 'dm_department', 'dm_gate', 'dm_location', 'dm_passcard', 'fk_passage'])
         names (table_name)
UNION ALL SELECT 'target', 'error_fk_passage', 0
UNION ALL SELECT 'target', 'dm_building', count(*) FROM buildings
UNION ALL SELECT 'target', 'dm_position', count(*) FROM job_positions
UNION ALL SELECT 'target', 'dm_security', count(*) FROM security_levels
UNION ALL SELECT 'target', 'cl_status', 5
UNION ALL SELECT 'target', 'cl_direction', 2
UNION ALL SELECT 'target', 'dm_date', DATE '2999-01-01' - DATE '1899-01-01' + 1
UNION ALL SELECT 'target', 'dm_time', 86400
UNION ALL SELECT 'datamart', 'throughput_datamart', 0
UNION ALL SELECT 'datamart', 'gate_analysis_datamart', 0
