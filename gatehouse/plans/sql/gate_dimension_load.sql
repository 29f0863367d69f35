SELECT surrogate_key AS dm_gate_id, cells[1]::BIGINT AS gate_key, cells[2] AS contact_information,
       cells[3] AS state, cells[4] AS throughput,
       effective_start_date, effective_end_date, current_flag, hash_key
FROM loaded_version
WHERE entity = 'gates'
