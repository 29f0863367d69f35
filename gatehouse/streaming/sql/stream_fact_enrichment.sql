SELECT message_id, id, dm_gate_key, dm_passcard_key, event_ts,
       strftime(event_ts, '%Y%m%d')::INT AS dm_date_id, strftime(event_ts, '%H%M%S') AS dm_time_id,
       state AS gate_state, person_id, department_id,
       CASE WHEN gate_key IS NULL OR passcard_key IS NULL OR event_ts IS NULL
              OR dm_status_id IS NULL OR dm_direction_id IS NULL THEN 'error' ELSE 'fact' END AS target
FROM checked_message
LEFT JOIN latest_gate ON gate_key = dm_gate_key
LEFT JOIN latest_passcard ON passcard_key = dm_passcard_key
LEFT JOIN latest_person ON person_key = person_id
WHERE reason IS NULL
