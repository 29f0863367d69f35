SELECT id, exit_id, 'stay' AS kind, dm_passcard_key, dm_gate_key, entered_at, left_at,
       (epoch_us(left_at) - epoch_us(entered_at)) // 1000000 AS stay_seconds
FROM stay
UNION ALL
SELECT id, NULL, 'no_exit', dm_passcard_key, dm_gate_key, event_ts, NULL, NULL
FROM granted_passage WHERE dm_direction_id = 1 AND id NOT IN (SELECT id FROM stay)
UNION ALL
SELECT id, NULL, 'no_entry', dm_passcard_key, dm_gate_key, NULL, event_ts, NULL
FROM granted_passage WHERE dm_direction_id = 2 AND id NOT IN (SELECT exit_id FROM stay)
