SELECT id, lag(id) OVER w AS previous_id, dm_passcard_key, dm_gate_key, event_ts,
       if(dm_direction_id = 1, 'double_in', 'double_out') AS violation,
       (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w)) // 1000000 AS gap_seconds
FROM granted_passage WHERE dm_direction_id IN (1, 2)
WINDOW w AS (PARTITION BY dm_passcard_key, dm_gate_key ORDER BY event_ts, id)
QUALIFY dm_direction_id = lag(dm_direction_id) OVER w
    AND event_ts > lag(event_ts) OVER w + INTERVAL 10 SECOND
    AND event_ts <= lag(event_ts) OVER w + INTERVAL 16 HOUR
