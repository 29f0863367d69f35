SELECT id, dm_gate_key, g.surrogate_key AS dm_gate_id, g.since AS gate_since,
       dm_passcard_key, c.surrogate_key AS dm_passcard_id, c.since AS passcard_since,
       dm_status_id, dm_direction_id, event_ts,
       strftime(event_ts, '%Y%m%d')::INT AS dm_date_id, strftime(event_ts, '%H%M%S') AS dm_time_id
FROM fact
JOIN last_landed_version g ON g.entity = 'gates' AND g.key = dm_gate_key::TEXT
JOIN last_landed_version c ON c.entity = 'passcards' AND c.key = dm_passcard_key::TEXT
