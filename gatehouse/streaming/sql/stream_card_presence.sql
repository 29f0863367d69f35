SELECT dm_passcard_key, id AS last_id, dm_gate_key AS last_gate_key, event_ts AS last_seen_at,
       if(dm_direction_id = 1, 'in', 'out') AS direction,
       min(event_ts) OVER (PARTITION BY dm_passcard_key) AS first_seen_at
FROM granted_passage WHERE dm_direction_id IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY dm_passcard_key ORDER BY event_ts DESC, id DESC) = 1
