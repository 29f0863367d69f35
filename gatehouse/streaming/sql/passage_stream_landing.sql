SELECT message_id, id, dm_gate_key, dm_passcard_key, dm_status_id, dm_direction_id, event_ts
FROM delivered_message WHERE reason IS NULL
