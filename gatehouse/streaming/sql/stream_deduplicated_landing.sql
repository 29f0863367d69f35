SELECT id, message_id, published_at, dm_gate_key, dm_passcard_key, dm_status_id, dm_direction_id, event_ts
FROM checked_message WHERE reason IS NULL
QUALIFY message_id = min(message_id) OVER (PARTITION BY id)
