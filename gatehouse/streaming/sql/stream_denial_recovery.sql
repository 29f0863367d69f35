SELECT d.id, d.dm_passcard_key, d.dm_gate_key, d.dm_status_id, d.event_ts, g.id AS recovery_id,
       (epoch_us(g.event_ts) - epoch_us(d.event_ts)) // 1000 AS wait_ms
FROM streamed_passage d
LEFT JOIN (SELECT * FROM streamed_passage WHERE dm_status_id IN (1, 2)) g
    ON g.dm_passcard_key = d.dm_passcard_key AND g.dm_gate_key = d.dm_gate_key
   AND g.event_ts > d.event_ts AND g.event_ts <= d.event_ts + INTERVAL 120 SECOND
WHERE d.dm_status_id IN (3, 4, 5)
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY g.event_ts, g.id) = 1
