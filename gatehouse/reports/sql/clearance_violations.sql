WITH RECURSIVE cleared (needed_level, card_level) AS (
    SELECT security_id, security_id FROM security_levels
    UNION
    SELECT needed_level, parent_id FROM cleared JOIN security_levels ON security_id = card_level
),
entered AS (
    SELECT id, event_ts, dm_passcard_key, person_id, dm_gate_key, location_key,
           c.security_id AS card_level, place.security_id AS needed_level
    FROM granted_passage JOIN place USING (dm_gate_key)
    ASOF JOIN passcard_row c ON passcard_key = dm_passcard_key AND loaded_at <= event_ts
    WHERE dm_direction_id = 1 AND place.security_id IN (SELECT security_id FROM security_levels)
)
SELECT * FROM entered ANTI JOIN cleared USING (needed_level, card_level)
