SELECT id, dm_gate_key, dm_passcard_key, dm_status_id, dm_direction_id, event_ts,
       concat_ws(',',
           CASE WHEN dm_gate_key NOT IN (SELECT gate_key FROM gate_landing) THEN 'gate' END,
           CASE WHEN dm_passcard_key NOT IN (SELECT passcard_key FROM passcard_landing) THEN 'passcard' END,
           CASE WHEN dm_status_id IS NULL THEN 'status' END,
           CASE WHEN dm_direction_id IS NULL THEN 'direction' END,
           CASE WHEN event_ts IS NULL THEN 'timestamp' END) AS reasons
FROM passage ANTI JOIN fact USING (id)
