WITH open_passage AS (
    SELECT *, TIMESTAMP '2024-03-06 10:30:00' AS alarm FROM granted_passage
    WHERE dm_direction_id IN (1, 2) AND event_ts BETWEEN alarm - INTERVAL 16 HOUR AND alarm
    QUALIFY row_number() OVER (PARTITION BY dm_passcard_key, dm_gate_key ORDER BY event_ts DESC, id DESC) = 1
        AND dm_direction_id = 1
)
SELECT building_id, dm_passcard_key, dm_gate_key AS last_gate_key, event_ts AS entered_at,
       person_id, name, surname, phone
FROM open_passage JOIN place USING (dm_gate_key)
ASOF LEFT JOIN passcard_row c ON c.passcard_key = dm_passcard_key AND c.loaded_at <= alarm
ASOF LEFT JOIN person_row p ON p.person_key = c.person_id AND p.loaded_at <= alarm
WHERE building_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY building_id, dm_passcard_key ORDER BY event_ts DESC, id DESC) = 1
