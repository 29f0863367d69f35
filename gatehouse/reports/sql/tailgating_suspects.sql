SELECT d.id, d.dm_gate_key, d.dm_passcard_key, d.event_ts, o.id AS opener_id,
       o.dm_passcard_key AS opener_passcard_key
FROM denied_passage d
JOIN granted_passage o
    ON o.dm_gate_key = d.dm_gate_key AND o.dm_direction_id = d.dm_direction_id
   AND o.dm_passcard_key <> d.dm_passcard_key
   AND o.event_ts > d.event_ts AND o.event_ts <= d.event_ts + INTERVAL 15 SECOND
ANTI JOIN granted_passage own
    ON own.dm_gate_key = d.dm_gate_key AND own.dm_passcard_key = d.dm_passcard_key
   AND own.event_ts > d.event_ts AND own.event_ts <= d.event_ts + INTERVAL 60 SECOND
WHERE d.dm_direction_id IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY o.event_ts, o.id) = 1
